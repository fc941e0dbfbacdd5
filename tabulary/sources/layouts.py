"""Schemas and delimited-file header mappings for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSchema:
    """Schema and read options for an input table.

    Attributes:
        name: The table's name in a data directory.
        columns: Column names and their Spark types, in order.
        headers: Mapping from column name to delimited-file header, where the two differ.
        separator: The field separator used in delimited files.
        marked_text: Whether empty strings and markers such as N/A in those files are read as null.
        optional: Columns that default to null when missing from delimited files.
        row_key: A surrogate key, numbered from 1 in file order when missing from delimited files.
    """

    name: str
    columns: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    separator: str = ","
    marked_text: bool = False
    optional: tuple[str, ...] = ()
    row_key: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def header(self, name: str) -> str:
        """Return a column's header in delimited files."""
        return self.headers.get(name, name)


BOOKS = TableSchema(
    "books",
    {
        "identifier": "bigint",
        "edition_statement": "string",
        "place_of_publication": "string",
        "date_of_publication": "string",
        "publisher": "string",
        "title": "string",
        "author": "string",
        "contributors": "string",
        "corporate_author": "string",
        "corporate_contributors": "string",
        "former_owner": "string",
        "engraver": "string",
        "issuance_type": "string",
        "image_url": "string",
        "shelfmarks": "string",
    },
    headers={"image_url": "Flickr URL"},
    marked_text=True,
)

BOOK_CITIES = TableSchema("book_cities", {"city": "string", "country": "string"})

ROUTE_TRAFFIC = TableSchema(
    "route_traffic",
    {
        "report_year": "int",
        "report_month": "string",
        "home_port": "string",
        "foreign_port": "string",
        "country": "string",
        "passengers_in": "bigint",
        "passengers_out": "bigint",
        "freight_in_tonnes": "double",
        "freight_out_tonnes": "double",
        "mail_in_tonnes": "double",
        "mail_out_tonnes": "double",
        "loaded_at": "timestamp_ntz",
    },
    headers={
        "report_year": "Year",
        "report_month": "Month",
        "home_port": "AustralianPort",
        "foreign_port": "ForeignPort",
        "freight_in_tonnes": "Freight_In_(tonnes)",
        "freight_out_tonnes": "Freight_Out_(tonnes)",
        "mail_in_tonnes": "Mail_In_(tonnes)",
        "mail_out_tonnes": "Mail_Out_(tonnes)",
    },
    optional=("loaded_at",),
)

AIRLINE_SEATS = TableSchema(
    "airline_seats",
    {
        "report_year": "int",
        "report_month": "string",
        "in_out": "string",
        "home_city": "string",
        "international_city": "string",
        "airline": "string",
        "route": "string",
        "port_country": "string",
        "port_region": "string",
        "max_seats": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    headers={
        "report_year": "Year",
        "report_month": "Month",
        "home_city": "Australian_City",
    },
    optional=("loaded_at",),
)

LOCATIONS_TYPE = "array<struct<street:string,suburb:string,post_code:string>>"

CALENDAR_EVENTS = TableSchema(
    "calendar_events",
    {
        "calendar_id": "bigint",
        "event_id": "bigint",
        "event_name": "string",
        "event_date": "string",
        "from_time": "string",
        "to_time": "string",
        "locations": LOCATIONS_TYPE,
        "description": "string",
    },
)

EVENT_REQUESTS = TableSchema(
    "event_requests",
    {
        "request_id": "bigint",
        "calendar_id": "bigint",
        "received_at": "timestamp_ntz",
        "verb": "string",
        "event_id": "bigint",
        "payload": "string",
        "list_args": "struct<sort_order:string,page:int,page_size:int,field_list:string>",
    },
)

SUBURBS = TableSchema(
    "suburbs",
    {
        "suburb_no": "bigint",
        "suburb_name": "string",
        "state_name": "string",
        "geo_point": "string",
        "geo_shape": "string",
    },
    headers={
        "suburb_name": "Official Name Suburb",
        "state_name": "Official Name State",
        "geo_point": "Geo Point",
        "geo_shape": "Geo Shape",
    },
    separator=";",
    marked_text=True,
    row_key="suburb_no",
)

CITY_POPULATIONS = TableSchema(
    "city_populations",
    {
        "city_no": "bigint",
        "city": "string",
        "lat": "double",
        "lng": "double",
        "population": "bigint",
    },
    row_key="city_no",
)

HOLIDAY_FEEDS = TableSchema(
    "holiday_feeds", {"feed_no": "bigint", "feed_year": "int", "payload": "string"}
)

FORECAST_DOCS = TableSchema(
    "forecast_docs",
    {
        "fetch_id": "bigint",
        "product": "string",
        "lat": "double",
        "lon": "double",
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
)

ATM_RECORDS = TableSchema(
    "atm_records",
    {
        "row_id": "bigint",
        "source_file": "string",
        "shops_around": "int",
        "zone_code": "string",
        "rival_atms": "int",
        "houses_nearby": "int",
        "placement": "string",
        "machine_type": "string",
        "service_tier": "string",
        "appearance": "string",
        "has_camera": "int",
        "age_years": "int",
        "attached_to": "string",
        "average_wait_time": "int",
        "day_type": "string",
        "rating": "int",
        "revenue": "double",
    },
    headers={
        "shops_around": "Number_of_Shops_Around_ATM",
        "attached_to": "ATM_Attached_to",
    },
    separator="\t",
    optional=("source_file",),
    row_key="row_id",
)

DIET_TRIALS = TableSchema(
    "diet_trials",
    {
        "person_id": "bigint",
        "gender": "int",
        "age": "int",
        "height": "int",
        "pre_weight": "int",
        "diet": "int",
        "weight_6_weeks": "double",
    },
    headers={
        "person_id": "Person",
        "pre_weight": "pre.weight",
        "weight_6_weeks": "weight6weeks",
    },
)
