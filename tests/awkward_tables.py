"""Small versions of all input tables with a high share of edge cases. All values are synthetic,
including the malformed JSON and invalid dates."""

import datetime as dt
import json
import random
from pathlib import Path

from tabulary.sources import layouts
from tests.support import write_input

NAN = float("nan")
# The last two sort one way by code point and the other way in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "na",
    "a",
    "B",
    "b ",
    'say "hi", \\',
    "two\nlines",
    "é",
    "ｚ",
    "😀",
]
SUBURBS = [
    "Ashby",
    "Ashby",
    "ashby",
    "Birch",
    "Cove",
    "Dale",
    "Elm",
    "Fern",
    "Nowhere",
    "",
    None,
]
DATES = [
    "15-3-2023",
    "15-03-2023",
    "15-03-2023",
    "16-03-2023",
    "19-3-2023",
    "22-03-2023",
]
RARE_DATES = [
    "23-03-2023",
    "14-3-2023",
    "20-3-2023",
    "28-02-2023",
    "29-2-2024",
    "1-1-1900",
]
BAD_DATES = [
    "31-02-2023",
    " 1-3-2023",
    "1-3-2023\n",
    "1-3-23",
    "2023-03-15",
    "١-3-2023",
    "",
]
BAD_TIMES = ["24:00", "9:60", " 9:00", "9:00\n", "09:00:00", "noon", "9", ""]
BROKEN_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"date": "15-3-2023", "from": "1:00", "to": "1:3',
    '{"date": "15-3-2023", "from": "1:00", "to": "1:30"} trailing',
    '{"date": "15-3-2023", "from": "1:00", "to": "1:30"}, {}',
    '[{"date": "15-3-2023", "from": "1:00", "to": "1:30"}]',
    "{'date': '15-3-2023', 'from': '1:00', 'to': '1:30'}",
]
START = dt.datetime(2023, 3, 1)


def _maybe_replace(rng, probability, replacements, default):
    return rng.choice(replacements) if rng.random() < probability else default


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _inject_nulls(rng, row, probability=0.04, keep=()):
    return {
        k: v if k in keep else _maybe_replace(rng, probability, [None], v)
        for k, v in row.items()
    }


def books(rng):
    places = [
        "London",
        "Nether-London",
        "london",
        "Saint-Malo",
        "Oslo",
        "Twin",
        "Lost",
        "N-A",
    ]
    years = [
        "1901 [1900]",
        "[1901]",
        "19015",
        " 1901",
        "1866",
        "1867",
        "186",
        "١٨٧٠",
        "0000",
    ]
    return [
        {
            name: rng.choice(TEXTS)
            for name in layouts.BOOKS.columns
            if name != "engraver"
        }
        | {
            "identifier": 7 * i - 7,
            "place_of_publication": rng.choice(places + TEXTS[:4]),
            "date_of_publication": rng.choice(years + TEXTS[:4]),
        }
        for i in range(150)
    ]


def book_cities(_rng):
    pairs = [("London", "England"), ("London", "England"), ("Saint Malo", "France")]
    pairs += [
        ("Saint-Malo", "Hyphenia"),
        ("Twin", "East"),
        ("Twin", "West"),
        ("Oslo", None),
    ]
    return [
        {"city": city, "country": country}
        for city, country in [*pairs, (None, "Limbo")]
    ]


def _random_route_month(rng):
    year = rng.choice([2018, 2019, 2021, 2021])
    return [
        year,
        f"{rng.choice(['Jan', 'Jan', 'Feb'])}-{year % 100}",
        rng.choice(["Hub", "Hub", "Hub", "HUB", "Quay ", ""]),
        rng.choice(["Far", "Far", "Isle"]),
        rng.choice(
            ["Aland", "Aland", "Aland", "Bel, North", "NA", "c", "D", "ｚ", "😀"]
        ),
    ]


def _make_delivery_row(rng, layout, values):
    loaded_at = dt.datetime(rng.choice([2019, 2020, 2022]), 1, 1)
    return _inject_nulls(rng, dict(zip(layout.columns, values))) | {
        "loaded_at": loaded_at
    }


def route_traffic(rng):
    def random_measures():
        return rng.choices([0, 10, 25], k=2) + rng.choices([0.0, 0.125, 2.5, NAN], k=4)

    rows = [
        _make_delivery_row(
            rng, layouts.ROUTE_TRAFFIC, _random_route_month(rng) + random_measures()
        )
        for _ in range(300)
    ]
    idle_route = [2021, "Mar-21", "Idle", "Far", None, 0, 0, NAN, 1.0, None, 1.0, START]
    return _add_duplicates(rng, rows) + [
        dict(zip(layouts.ROUTE_TRAFFIC.columns, idle_route))
    ]


def airline_seats(rng):
    def make_row():
        year, month, home_port, foreign_port, country = _random_route_month(rng)
        direction = rng.choice(["I", "O", "I", "O", "o", "O "])
        airline = rng.choice(["Air", "air", "Jet"])
        region = rng.choice(["North", "North", "South"])
        seats = rng.choice([0, 0, 40, 150])
        values = [
            year,
            month,
            direction,
            home_port,
            foreign_port,
            airline,
            "A-B",
            country,
            region,
            seats,
        ]
        return _make_delivery_row(rng, layouts.AIRLINE_SEATS, values)

    return _add_duplicates(rng, [make_row() for _ in range(600)])


def _random_calendar_id(rng):
    return rng.choice([7, 7, 7, 7, -1, 2, 2, 3, 2**40])


def _random_slot(rng):
    start = _maybe_replace(rng, 0.1, [0, 599, 1430], 15 * rng.randrange(95))
    end = min(
        1439, start + _maybe_replace(rng, 0.08, [0, 1, 240], 15 * rng.randint(1, 3))
    )
    time_format = rng.choice(["{:02}:{:02}", "{}:{}"])
    times = [time_format.format(*divmod(minute, 60)) for minute in (start, end)]
    date = _maybe_replace(
        rng, 0.06, BAD_DATES, _maybe_replace(rng, 0.4, RARE_DATES, rng.choice(DATES))
    )
    return [date, *(_maybe_replace(rng, 0.03, BAD_TIMES, time) for time in times)]


def _random_locations(rng):
    return [
        {
            "street": rng.choice(TEXTS),
            "suburb": rng.choice(SUBURBS),
            "post_code": "0800",
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def calendar_events(rng):
    keys = {
        (
            _random_calendar_id(rng),
            _maybe_replace(rng, 0.03, [-4, 2**50], rng.randrange(90)),
        )
        for _ in range(260)
    }
    rows = [
        dict(zip(("event_date", "from_time", "to_time"), _random_slot(rng)))
        | {
            "calendar_id": calendar_id,
            "event_id": event_id,
            "event_name": rng.choice(TEXTS),
            "locations": _maybe_replace(
                rng, 0.1, [None, [None]], _random_locations(rng)
            ),
            "description": rng.choice(TEXTS),
        }
        for calendar_id, event_id in sorted(keys)
    ]
    all_day_slot = {"event_date": "1-3-2023", "from_time": "0:00", "to_time": "23:59"}
    return rows + [{"calendar_id": 9, "event_id": i} | all_day_slot for i in range(3)]


def _random_payload(rng, verb, event_id):
    locations = [
        {k: v for k, v in location.items() if v is not None}
        for location in _random_locations(rng)
    ]
    body = dict(zip(("date", "from", "to"), _random_slot(rng)))
    body |= {
        "name": rng.choice(TEXTS[1:]),
        "description": rng.choice(TEXTS[1:]),
        "location": locations,
    }
    omit_times = verb == "PUT" and rng.random() < 0.4
    for field in list(body):
        omit_probability = {
            "POST": 0.03,
            "PUT": 0.1 if field in ("from", "to") else 0.5,
        }[verb]
        if rng.random() < omit_probability or (omit_times and field in ("from", "to")):
            body[field] = "-"
            if rng.random() < 0.5:
                del body[field]
    invalid_overrides = [
        {"name": None},
        {"date": 15032023},
        {"Name": "x"},
        {"id": 5},
        {"id": "5"},
    ]
    invalid_overrides += [
        {"location": x} for x in (None, {}, "x", ["x"], [None], [{"suburb": 1}])
    ]
    valid_overrides = [{"location": [{"floor": 2, "Suburb": 1}]}, {"id": event_id or 0}]
    body |= _maybe_replace(rng, 0.2, invalid_overrides + 3 * valid_overrides, {})
    body |= _maybe_replace(rng, 0.06, [{"colour": "red"}, {"": None}], {})
    return _maybe_replace(
        rng, 0.06, BROKEN_PAYLOADS, json.dumps(body, indent=rng.choice([None, 1]))
    )


def _random_list_args(rng):
    sort_orders = [
        None,
        "-id",
        "+date,-name",
        "-from,+to",
        "+location,-description,-id",
        "-name,+name",
    ]
    sort_orders += [
        "+id,-date",
        "-date,-to,+from,+name,-location,+description",
        "id",
        "+ID",
        "+id,",
    ]
    field_lists = [
        None,
        "id,name,date,from,to,location,description",
        "to,id,id",
        "name",
        "id, name",
        "",
    ]
    list_args = {
        "sort_order": rng.choice(sort_orders),
        "page": rng.choice([None, 1, 1, 2, 3, 0, 2**31 - 1]),
        "page_size": rng.choice([None, 1, 7, 30, 0, 2**31 - 1]),
        "field_list": rng.choice(field_lists + field_lists[:2]),
    }
    return _maybe_replace(rng, 0.05, [None], list_args)


def event_requests(rng):
    def make_row(request_id):
        verb = rng.choice(4 * ["POST"] + 3 * ["PUT", "GET"] + 2 * ["DELETE"] + ["post"])
        null_id_probability = {"POST": 0.95, "GET": 0.6}.get(verb, 0.04)
        event_id = _maybe_replace(
            rng, null_id_probability, [None], rng.randrange(rng.choice([8, 40, 100]))
        )
        return {
            "request_id": request_id,
            "calendar_id": _maybe_replace(rng, 0.1, [404], _random_calendar_id(rng)),
            "received_at": START + dt.timedelta(seconds=37.5 * rng.randrange(400)),
            "verb": verb,
            "event_id": event_id,
            "payload": (
                _random_payload(rng, verb, event_id)
                if verb in ("POST", "PUT")
                else None
            ),
            "list_args": _random_list_args(rng) if verb == "GET" else None,
        }

    return _add_duplicates(rng, [make_row(request_id) for request_id in range(-3, 900)])


def suburbs(rng):
    ring = [[150.5, -33.25], [151, -33], [150.75, -34.0], [150.5, -33.25]]
    geometries = [
        {"type": "Polygon", "coordinates": [ring, ring[:2]]},
        {"coordinates": [[ring[::-1]], [ring]], "type": "MultiPolygon"},
        {
            "type": "Polygon",
            "coordinates": [[[1.5], [], None, "x", ["2", 3e1, 9], [True, {}]]],
        },
        {"type": "Polygon", "coordinates": [[ring]]},
        {"type": "MultiPolygon", "coordinates": [[ring], "junk"]},
        {"type": "polygon", "coordinates": [ring]},
        {"type": "Point", "coordinates": [1, 2]},
        {"type": "Polygon", "coordinates": [[]]},
        {"type": "Polygon"},
    ]
    payloads = [json.dumps(geometry) for geometry in geometries]
    payloads += [payloads[0][:-1], payloads[0] + "]", None]
    records = [("Ashby", "-1.5, 1"), ("Birch", " -2.5 ,+2.0 "), ("Cove", "unknown")]
    records += [
        ("Dale", "-3.5,3"),
        ("Elm", "-4.5, 4"),
        ("Fern", "1e1, 2"),
        ("", "-1.5,1"),
    ]
    records += [
        (None, "-1.5, 1"),
        ("Cove", "-1.5, 1"),
        ("Ashby", "-2.5, 2"),
        ("Glen", "1,2,3"),
    ]
    records += 13 * [("Heath", "0,0")]
    return [
        dict(
            zip(
                layouts.SUBURBS.columns,
                [i, name, state, point, payloads[i % len(payloads)]],
            )
        )
        for i, (name, point) in enumerate(records)
        for state in [_maybe_replace(rng, 0.1, [None], "West; Coast")]
    ]


def city_populations(rng):
    def make_row(city_no):
        location_id = rng.randint(1, 6)
        values = [
            city_no,
            rng.choice(TEXTS),
            -location_id - 0.5,
            float(location_id),
            rng.choice([5, 90, 90]),
        ]
        city = dict(zip(layouts.CITY_POPULATIONS.columns, values))
        return _inject_nulls(rng, city, 0.1, keep=["city_no"])

    return [make_row(city_no) for city_no in range(30)]


def holiday_feeds(_rng):
    dirty_feed = [
        {"date": "2023-03-16", "localName": None},
        {"localName": "Undated"},
        5,
        None,
    ]
    dirty_feed += [{"date": "2023-03-15", "localName": 'Ides "é"', "counties": ["A"]}]
    dirty_feed += [
        {"date": "2023-3-19", "localName": "Short"},
        {"date": "2023-02-30", "localName": 7},
    ]
    valid_feed = [
        {"date": f"2023-03-{day}", "localName": f"Day {day}"}
        for day in (22, 16, 15, 22)
    ]
    payloads = [
        json.dumps(valid_feed)[:-1],
        json.dumps(dirty_feed, indent=2),
        json.dumps(valid_feed),
    ]
    payloads += [None, "", "[]", json.dumps(valid_feed[0])]
    return [
        {"feed_no": n, "feed_year": 2023, "payload": text}
        for n, text in enumerate(payloads)
    ]


def forecast_docs(rng):
    def maybe_corrupt(value):
        return _maybe_replace(
            rng, 0.1, [None, "12", 1.5, 3.0, 2**40, True, -9999], value
        )

    def make_step(product, index, is_clean):
        transform = (lambda value: value) if is_clean else maybe_corrupt
        weather = rng.choice(
            ["clear", "rain"] if is_clean else ["clear", "rain", None, 5, [1, 2]]
        )
        if product == "daily":
            fields = {
                "weather": weather,
                "temp2m": transform({"max": transform(20), "min": transform(index)}),
            }
        else:
            fields = {
                "timepoint": transform(3 * index + 3),
                "weather": weather,
                "rh2m": "40%",
            }
            fields["temp2m"] = transform(index)
        return (
            fields
            if is_clean
            else _maybe_replace(rng, 0.1, [None, 4, "x", [], {}], fields)
        )

    rows = []
    for product, n_steps in (("hourly", 62), ("daily", 6)):
        for location_id in range(1, 5):
            for fetch_index in range(3):
                steps = [
                    make_step(product, n, is_clean=location_id == 2)
                    for n in range(n_steps)
                ]
                text = json.dumps(
                    {"dataseries": steps[::-1] if location_id == 3 else steps}
                )
                malformed = [
                    None,
                    text[:-1],
                    text + "}",
                    '{"dataseries": {}}',
                    f"[{text}]",
                ]
                payload = (
                    rng.choice(malformed)
                    if fetch_index == (2 if location_id == 4 else 0)
                    else text
                )
                fetched_at = START + dt.timedelta(hours=min(fetch_index, 1))
                values = [
                    len(rows),
                    product,
                    -location_id - 0.5,
                    float(location_id),
                    fetched_at,
                    payload,
                ]
                rows.append(dict(zip(layouts.FORECAST_DOCS.columns, values)))
    return _add_duplicates(rng, rows)


def atm_records(rng):
    def random_features():
        n_shops = rng.randrange(12)
        n_rivals = rng.randrange(6)
        return {
            "shops_around": n_shops,
            "zone_code": rng.choice(["b", "a", "B", "ｚ", "😀"]),
            "rival_atms": n_rivals,
            "houses_nearby": 2 * n_shops + n_rivals,
            "placement": rng.choice(["Indoor", "indoor", "", None]),
            "machine_type": rng.choice(["Deposit", "Deposit ", "N/A", "tab\there"]),
            "service_tier": _maybe_replace(
                rng, 0.05, ["Plus"], rng.choice(["Basic", None])
            ),
            "appearance": None,
            "has_camera": rng.choice([0, 1, None]),
            "age_years": rng.choice([-1, 2, 5, None]),
            "attached_to": rng.choice(["Branch", "Branch", "Café", "Mall", None]),
            "average_wait_time": rng.randrange(4),
            "day_type": rng.choice(["Weekday", "Weekend"]),
        }

    shared_features = random_features()
    rows = []
    for i in range(400):
        features = _maybe_replace(rng, 0.33, [shared_features], random_features())
        rating = min(5, 1 + features["shops_around"] // 3 + rng.randrange(2))
        revenue = 900.0 * rating + 40 * features["rival_atms"] + rng.gauss(0, 300)
        labels = {
            "rating": _maybe_replace(rng, 0.03, [None], rating),
            "revenue": _maybe_replace(rng, 0.04, [None, NAN], revenue),
        }
        split = "test" if i % 4 == 0 else "train"
        unseen_category = {"zone_code": "unseen"} if i % 20 == 0 else {}
        rows.append(
            features
            | labels
            | unseen_category
            | {"row_id": 3 * i - 50, "source_file": split}
        )
    kiosk_row = rows[1] | {
        "row_id": 5_000,
        "attached_to": "Kiosk",
        "rating": 2,
        "revenue": 1.0,
    }
    return [*rows, kiosk_row]


def diet_trials(rng):
    def make_row(person_id):
        weight = rng.randrange(55, 100)
        final_weight = _maybe_replace(rng, 0.1, [NAN], weight - 4 * rng.random())
        values = [
            person_id,
            1,
            rng.randrange(18, 70),
            rng.randrange(60, 200),
            weight,
            2,
            final_weight,
        ]
        return _inject_nulls(
            rng, dict(zip(layouts.DIET_TRIALS.columns, values)), keep=["person_id"]
        )

    other_diet_row = dict(
        zip(layouts.DIET_TRIALS.columns, [99, 0, 30, 170, 70, 3, None])
    )
    return [make_row(person_id) for person_id in range(60)] + [other_diet_row]


TABLE_GENERATORS = (
    (layouts.BOOKS, books),
    (layouts.BOOK_CITIES, book_cities),
    (layouts.ROUTE_TRAFFIC, route_traffic),
    (layouts.AIRLINE_SEATS, airline_seats),
    (layouts.CALENDAR_EVENTS, calendar_events),
    (layouts.EVENT_REQUESTS, event_requests),
    (layouts.SUBURBS, suburbs),
    (layouts.CITY_POPULATIONS, city_populations),
    (layouts.HOLIDAY_FEEDS, holiday_feeds),
    (layouts.FORECAST_DOCS, forecast_docs),
    (layouts.ATM_RECORDS, atm_records),
    (layouts.DIET_TRIALS, diet_trials),
)


def write_all_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate every input table and write it to `output_dir`."""
    for layout, generate_rows in TABLE_GENERATORS:
        write_input(output_dir, layout, generate_rows(random.Random(seed)))
