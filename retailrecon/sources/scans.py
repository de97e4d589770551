"""Scans of warehouse tables, remote databases, text dumps and stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """A remote SQL table read in ``partitions`` parallel range queries on ``column``.

    Each task reads one stride of ``lower`` .. ``upper``; rows outside the
    bounds fall into the first and last strides, so nothing is lost.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def scan_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless tab-separated files with a fixed schema (no inference pass)."""
    return spark.read.csv(path, sep="\t", header=False, schema=schema, nullValue="NULL")


def scan_console_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Pipe-bordered console output (``| a | b |`` rows between ``+---+`` rules) to typed rows.

    Border and header lines are dropped, cells are trimmed, the text ``NULL``
    is null, and each cell is cast with ``try_cast`` so a malformed value is
    null instead of failing the job.
    """
    names = [f.name for f in schema.fields]
    lines = spark.read.text(path)
    body = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\s*\|", ""), r"\|\s*$", "")
    cells = F.transform(F.split(body, r"\|"), lambda c: F.nullif(F.trim(c), F.lit("NULL")))
    rows = lines.filter(F.col("value").rlike(r"^\s*\|")).select(cells.alias("c"))
    first = F.col("c")[0]
    rows = rows.filter(~first.eqNullSafe(F.lit(names[0])))
    return rows.select(*[F.col("c")[i].try_cast(f.dataType).alias(f.name)
                         if f.dataType.simpleString() != "string" else F.col("c")[i].alias(f.name)
                         for i, f in enumerate(schema.fields)])


def scan_stanza_lists(spark: SparkSession, path: str) -> DataFrame:
    """Every ``doc_info`` line as ``(file, at, category_path, ids)``, with the ``ic_key`` line before it.

    Stanzas, not lines, are the records of the reader, so a large file is divided among many tasks
    and none of them loses the category line above its first ids.  ``at`` orders the
    lines of a file; ``ids`` are its numbers of 3 digits or more.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    stanzas = spark.read.option("lineSep", "ic_key").text(path).select(F.col("_metadata.file_path").alias("file"), place.alias("at"), "value")
    # Text before the first category line of a file has none.
    key = F.regexp_extract("value", r"^\s*[:=\t ]\s*(?!doc_info)(\S+)", 1)
    lines = stanzas.select("file", "at", F.when(key != "", key).alias("category_path"), F.posexplode(F.split("value", r"\r?\n")).alias("n", "line"))
    ids = F.transform(F.regexp_extract_all("line", F.lit(r"\b(\d{3,})\b"), 1), lambda x: x.cast("bigint"))
    return (lines.filter(F.col("line").rlike(r"^\s*doc_info"))
            .select("file", F.struct("at.*", "n").alias("at"), "category_path", ids.alias("ids")))


def scan_stanza_dump(spark: SparkSession, path: str) -> DataFrame:
    """``(category_path, position, product_id)`` of the ids under each category of a file, in their order."""
    ids = scan_stanza_lists(spark, path).select("file", "at", "category_path", F.posexplode("ids").alias("k", "product_id"))
    order = Window.partitionBy("file", "category_path").orderBy("at", "k")
    return ids.select("category_path", F.row_number().over(order).cast("int").alias("position"), "product_id")


# Stored dashboard responses: an overview payload holds data.list[].sub[] with a
# metric's code, label, value and its three changes; paged payloads hold rows
# in payload.modelList[] (with total) or payload.resultList[] (with totalCount).
OVERVIEW_SCHEMA = ("data struct<list: array<struct<name: string, sub: array<struct<ename: string, name: string, "
                   "value_ori: string, value_hb: string, tb_week: string, tb_year: string>>>>>")
PAGED_SCHEMA = "payload struct<modelList: array<map<string,string>>, resultList: array<map<string,string>>>"
LABEL_FIELDS = ["name", "path", "children"]  # of a listed record; its other fields are metrics


def flatten_overview_payloads(payloads: DataFrame, col: str = "body") -> DataFrame:
    """Overview payload text to ``(payload_id, group, metric, value, prev_pct, week_pct, year_pct)``.

    Values go through :func:`parse_metric_value`; placeholder values such as
    ``--`` become null.
    """
    from ..functions.text import parse_metric_value
    parsed = payloads.select("payload_id", F.from_json(col, OVERVIEW_SCHEMA).alias("p"))
    groups = parsed.select("payload_id", F.explode("p.data.list").alias("g"))
    subs = groups.select("payload_id", F.col("g.name").alias("group"), F.explode("g.sub").alias("s"))
    return subs.select("payload_id", "group", F.col("s.ename").alias("metric"),
                       *[parse_metric_value(F.col(f"s.{src}"))["number"].cast("double").alias(dst)
                         for src, dst in (("value_ori", "value"), ("value_hb", "prev_pct"),
                                          ("tb_week", "week_pct"), ("tb_year", "year_pct"))])


def flatten_paged_payloads(payloads: DataFrame, col: str = "body") -> DataFrame:
    """Paged payload text in the columns of :func:`flatten_overview_payloads`: each listed record is a
    group, by its name, and has no changes."""
    from ..functions.text import parse_metric_value
    parsed = payloads.select("payload_id", F.from_json(col, PAGED_SCHEMA).alias("p"))
    records = parsed.select("payload_id", F.explode(F.coalesce("p.payload.modelList", "p.payload.resultList")).alias("r"))
    fields = records.select("payload_id", F.col("r")["name"].alias("group"), F.explode("r").alias("metric", "text"))
    return (fields.filter(~F.col("metric").isin(LABEL_FIELDS))
            .select("payload_id", "group", "metric", parse_metric_value("text")["number"].cast("double").alias("value"),
                    *[F.lit(None).cast("double").alias(c) for c in ("prev_pct", "week_pct", "year_pct")]))


def flatten_payloads(payloads: DataFrame, col: str = "body") -> DataFrame:
    """Metric rows of stored payloads of either layout; text of neither gives no row."""
    return flatten_overview_payloads(payloads, col).unionByName(flatten_paged_payloads(payloads, col))


# ------------------------------------------------------------- document exports

def scan_documents(spark: SparkSession, path: str, schema: StructType | str, ts_col: str | None = None,
                   start=None, end=None, search_hits: bool = False) -> DataFrame:
    """JSON-lines exports of a document store, one document per line, with a fixed schema.

    With ``search_hits`` each line is a search response instead, and the documents
    are the ``_source`` of every entry of ``hits.hits``.  With ``ts_col``, only
    documents whose time lies in [start, end] are kept (a pushed-down filter on a
    flat export).  Malformed lines give null columns rather than failing the job.
    """
    if search_hits:
        doc = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1]
        wrapper = f"hits struct<hits: array<struct<_source: struct<{doc}>>>>"
        raw = spark.read.schema(wrapper).json(path)
        docs = raw.select(F.explode("hits.hits").alias("h")).select("h._source.*")
    else:
        docs = spark.read.schema(schema).json(path)
    if ts_col is not None:
        docs = docs.filter(F.col(ts_col).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
    return docs


# ------------------------------------------------------------ wide-column cells

def wide_row_key(id_col) -> F.Column:
    """Row key of a wide-column table: the id's last three characters, then the id, so
    consecutive ids spread over the key space."""
    c = F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")
    return F.concat(F.substring(c, -3, 3), c)


def scan_wide_cells(cells: DataFrame, qualifiers: list[str], key_col: str = "row_key",
                    qualifier_col: str = "qualifier", value_col: str = "value") -> DataFrame:
    """Cells ``(row_key, qualifier, value)`` of a wide-column export, values as bytes or
    text, to one row per id with a string column per requested qualifier
    (``family:name`` becomes ``name``).  The id is the row key without its three-character
    prefix.  The qualifier list is fixed, so the pivot needs no pass to find values;
    a qualifier a row lacks is null, and a repeated cell keeps its greatest value."""
    key = F.col(key_col).cast("string")
    value = F.col(value_col).cast("string")
    flat = cells.select(F.substring(key, 4, 1 << 20).alias("id"), F.col(qualifier_col).cast("string").alias("q"),
                        value.alias("v"))
    wide = flat.filter(F.col("q").isin(qualifiers)).groupBy("id").pivot("q", qualifiers).agg(F.max("v"))
    return wide.select("id", *[F.col(f"`{q}`").alias(q.split(":", 1)[-1]) for q in qualifiers])


# ------------------------------------------------------------ key-value snapshots

def scan_hash_snapshot(entries: DataFrame, field_col: str = "field", value_col: str = "value",
                       parts=("customer_id", "supplier_id", "shop_id")) -> DataFrame:
    """Entries of a key-value hash exported as ``(field, value)`` rows: the field
    ``customer#supplier#shop`` is split into its parts, and the value, a JSON list of
    task ids, gives its first id; an empty, missing or malformed list gives ``''``."""
    pieces = F.split(F.col(field_col), "#")
    ids = F.from_json(F.col(value_col), "array<string>")
    return entries.select(*[F.try_element_at(pieces, F.lit(i + 1)).alias(p) for i, p in enumerate(parts)],
                          F.coalesce(F.try_element_at(ids, F.lit(1)), F.lit("")).alias("first_task_id"))
