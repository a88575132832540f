"""Small test corpora and helpers. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Column names the operators use internally, added to test inputs to check for name collisions.
CONFLICTING_COLUMNS = (
    "anchor bucket component copies document fingerprint hash kept key lane licenses link offset owner pages "
    "posterior rate row row_id score secrets shard slot spans start tokens"
).split()


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return (doc_id, text) pairs covering nulls, empty and very long texts, duplicate rows and a duplicate ID."""
    duplicate_text = random_text("twice", 80)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (None, random_text("no id", 70)),
        (None, random_text("no id either", 70)),
        (None, None),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, random_text("one", 50)),
        (904, random_text("another", 50)),
        (905, random_text("long", 40_000)),
        (-906, "žluťoučký 🐎 \x00 kůň " * 3),
    ]


def documents(spark, rows, **extra_columns):
    """Build a documents DataFrame from (doc_id, text) pairs, adding all ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def read_input_rows(data_dir, table_name, *columns):
    return to_sorted_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns)),
        *columns,
    )


def to_sorted_tuples(result, *columns):
    """Collect the given columns as sorted tuples for order-independent comparison."""
    table = (
        result if isinstance(result, pa.Table) else result.select(*columns).toArrow()
    )
    return sort_rows(zip(*(table[name].to_pylist() for name in columns)))


def sort_rows(rows):
    return sorted(rows, key=repr)


def run_sql(sql, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
