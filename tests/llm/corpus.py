"""Synthetic text and DataFrame helpers for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "score predicted v features draw place quality digest registers bucket component_id kept"
    " n_shingles leaf version copies token_ids decoded chunk tokens is_target detections findings"
    " original content record_id layout turns record item_id row rows root group"
).split()


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(table, schema).coalesce(2).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs or plain texts numbered from 0."""
    rows = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    return make_df(spark, "doc_id long, text string", rows)


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words of two to seven letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(random_words(seed, n_words, alphabet))


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def brute_force_components(node_ids, edges) -> dict:
    """Map each node to the smallest id in its connected component, by brute force."""
    roots = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
