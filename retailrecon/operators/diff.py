"""Row-by-row comparison of an expected (recomputed) table with an actual (published)
one.

Both sides are joined once on their keys, null-safely, with a presence marker
on each side; differences are exploded into long rows ``(keys, field, status,
expected, actual)``.  Statuses: ``mismatch``, ``missing_in_actual``,
``missing_in_expected``, ``type_mismatch``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType, VariantType


def _c(name: str):
    return F.col(f"`{name}`")


def _keyed_join(expected: DataFrame, actual: DataFrame, keys: list[str], how: str) -> DataFrame:
    e = expected.select(*[_c(k).alias(f"_ek_{k}") for k in keys],
                        *[_c(c).alias(f"_e_{c}") for c in expected.columns if c not in keys],
                        F.lit(True).alias("_e_present"))
    a = actual.select(*[_c(k).alias(f"_ak_{k}") for k in keys],
                      *[_c(c).alias(f"_a_{c}") for c in actual.columns if c not in keys],
                      F.lit(True).alias("_a_present"))
    cond = reduce(lambda x, y: x & y, [F.col(f"_ek_{k}").eqNullSafe(F.col(f"_ak_{k}")) for k in keys])
    j = e.join(a, cond, how)
    return j.select(*[F.coalesce(_c(f"_ek_{k}"), _c(f"_ak_{k}")).alias(k) if how == "full"
                      else _c(f"_ek_{k}").alias(k) for k in keys],
                    *[_c(c) for c in j.columns if not c.startswith("_ek_") and not c.startswith("_ak_")])


def diff_exact(expected: DataFrame, actual: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One-sided exact comparison: every expected key is looked up in ``actual``.

    A key absent from ``actual`` gives one ``missing_in_actual`` row with a null
    field; otherwise each field whose values differ (null equals null) gives a
    ``mismatch`` row with both values as text.  Keys only in ``actual`` are
    ignored.  Keys must be unique on each side.
    """
    j = _keyed_join(expected, actual, keys, "left")
    missing = j.filter(F.col("_a_present").isNull()).select(
        *keys, F.lit(None).cast("string").alias("field"), F.lit("missing_in_actual").alias("status"),
        F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("actual"))
    cells = F.array(*[F.struct(F.lit(f).alias("field"),
                               (~F.col(f"_e_{f}").eqNullSafe(F.col(f"_a_{f}"))).alias("differs"),
                               F.col(f"_e_{f}").cast("string").alias("expected"),
                               F.col(f"_a_{f}").cast("string").alias("actual")) for f in fields])
    differing = (j.filter(F.col("_a_present"))
                 .select(*keys, F.explode(F.filter(cells, lambda c: c["differs"])).alias("c"))
                 .select(*keys, "c.field", F.lit("mismatch").alias("status"), "c.expected", "c.actual"))
    return differing.unionByName(missing)


def _apart(a, b, tolerance: float):
    """Whether two numbers differ by more than the tolerance; NaN equals only NaN."""
    return F.when(F.isnan(a) | F.isnan(b), F.isnan(a) != F.isnan(b)).otherwise(F.abs(a - b) > F.lit(tolerance))


def diff_tolerant(expected: DataFrame, actual: DataFrame, keys: list[str], value: str,
                  tolerance: float = 0.5) -> DataFrame:
    """Two-sided comparison of one value column with an absolute tolerance.

    Numbers differ when ``|expected - actual|`` is above the tolerance (a gap
    equal to it matches); a value against null is a type mismatch; two nulls match,
    and so do two NaN values.  Only differing keys are returned.
    """
    j = _keyed_join(expected.select(*keys, value), actual.select(*keys, value), keys, "full")
    e, a = F.col(f"_e_{value}"), F.col(f"_a_{value}")
    status = (F.when(F.col("_a_present").isNull(), F.lit("missing_in_actual"))
              .when(F.col("_e_present").isNull(), F.lit("missing_in_expected"))
              .when(e.isNull() & a.isNull(), F.lit(None))
              .when(e.isNull() | a.isNull(), F.lit("type_mismatch"))
              .when(_apart(e, a, tolerance), F.lit("mismatch")))
    return (j.select(*keys, status.alias("status"), e.alias("expected"), a.alias("actual"))
            .filter(F.col("status").isNotNull()))


def diff_any_candidate(expected: DataFrame, actual: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """With repeated keys, an expected row passes when any actual row with its key has
    equal values (null equals null); the expected rows that pass with no actual row
    are returned with status ``no_match``.

    A null-safe anti join on keys plus values does this without pairing rows.
    """
    cols = [*keys, *fields]
    e = expected.select(*cols)
    a = actual.select(*[F.col(c).alias(f"_a_{c}") for c in cols]).distinct()
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_a_{c}")) for c in cols])
    return e.join(a, cond, "left_anti").withColumn("status", F.lit("no_match"))


def flatten_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Nested structs to dotted leaf columns, so that nested results compare as flat ones."""
    cols = []

    def walk(dtype, path, expr):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name, expr[f.name])
        else:
            cols.append(expr.alias(prefix + path))

    for f in df.schema.fields:
        walk(f.dataType, f.name, F.col(f"`{f.name}`"))
    return df.select(*cols)


def diff_nested(expected: DataFrame, actual: DataFrame, keys: list[str], tolerance: float = 0.5) -> DataFrame:
    """Compare nested results leaf by leaf; each differing leaf is reported with its path.

    Numeric leaves use the tolerance at every depth, other leaves compare exactly.
    """
    e, a = flatten_columns(expected), flatten_columns(actual)
    leaves = [c for c in e.columns if c not in keys and c in a.columns]
    numeric = {f.name for f in e.schema.fields if isinstance(f.dataType, NumericType)}
    j = _keyed_join(e, a, keys, "full")

    def cell(c):
        ev, av = F.col(f"`_e_{c}`"), F.col(f"`_a_{c}`")
        if c in numeric:
            differs = (ev.isNull() != av.isNull()) | _apart(ev, av, tolerance)
        else:
            differs = ~ev.eqNullSafe(av)
        kind = F.when(ev.isNull() != av.isNull(), F.lit("type_mismatch")).otherwise(F.lit("mismatch"))
        return F.struct(F.lit(c).alias("path"), F.coalesce(differs, F.lit(False)).alias("differs"),
                        kind.alias("status"), ev.cast("string").alias("expected"),
                        av.cast("string").alias("actual"))

    present = F.col("_e_present").isNotNull() & F.col("_a_present").isNotNull()
    leaf_rows = (j.filter(present)
                 .select(*keys, F.explode(F.filter(F.array(*[cell(c) for c in leaves]), lambda x: x["differs"]))
                         .alias("c"))
                 .select(*keys, "c.path", "c.status", "c.expected", "c.actual"))
    one_sided = j.filter(~present).select(
        *keys, F.lit(None).cast("string").alias("path"),
        F.when(F.col("_a_present").isNull(), F.lit("missing_in_actual")).otherwise(F.lit("missing_in_expected"))
        .alias("status"), F.lit(None).cast("string").alias("expected"), F.lit(None).cast("string").alias("actual"))
    return leaf_rows.unionByName(one_sided)


def _depth(dtype: DataType, variant_depth: int) -> int:
    """Levels of fields, entries and items below a value of type ``dtype``."""
    if isinstance(dtype, VariantType):
        return variant_depth
    if isinstance(dtype, StructType):
        inner = [f.dataType for f in dtype.fields]
    else:
        inner = [dtype.valueType] if isinstance(dtype, MapType) else [dtype.elementType] if isinstance(dtype, ArrayType) else None
    return 0 if inner is None else 1 + max((_depth(t, variant_depth) for t in inner), default=0)


def document_leaves(documents: DataFrame, depth: int) -> DataFrame:
    """One row per leaf of the Variant column ``document``, with its ``path``, such as ``lines[2].price``.

    Nulls and empty lists and maps are leaves, and so is whatever lies below ``depth`` levels.
    """
    spark = documents.sparkSession
    others = [c for c in documents.columns if c != "document"]
    rows = documents.withColumn("path", F.lit(""))
    for _ in range(depth):
        parts = spark.tvf.variant_explode_outer(F.col("document").outer()).toDF("_pos", "_key", "_part")
        name = F.when(F.col("_key").isNull(), F.format_string("[%d]", "_pos")).when(F.col("path") == "", F.col("_key")).otherwise(F.concat(F.lit("."), "_key"))
        # A leaf has no parts and stays as it is.
        leaf = F.col("_pos").isNull()
        rows = rows.lateralJoin(parts).select(*others, F.when(leaf, F.col("document")).otherwise(F.col("_part")).alias("document"),
                                              F.when(leaf, F.col("path")).otherwise(F.concat("path", name)).alias("path"))
    return rows


def diff_documents(expected: DataFrame, actual: DataFrame, keys: list[str], tolerance: float = 0.5, variant_depth: int = 8) -> DataFrame:
    """Compare rows of any nesting, with lists, maps and Variant columns, and report the path of each difference.

    The two sides may differ in their types.  Numbers of any type differ beyond ``tolerance``; a leaf that is a
    number on one side and text or null on the other is a ``type_mismatch``.  A key on one side only gives one
    row without a path.  Items of a list are compared by position, parts of a Variant column beyond
    ``variant_depth`` levels as a whole.  Keys must be unique on each side; keys of maps must be text.
    """
    def documents(df):
        return df.select(*keys, F.to_variant_object(F.struct(*[_c(c) for c in df.columns if c not in keys])).alias("document"))

    depth = max(_depth(df.drop(*keys).schema, variant_depth) for df in (expected, actual))
    j = _keyed_join(documents(expected), documents(actual), keys, "full")
    both = F.col("_e_present").isNotNull() & F.col("_a_present").isNotNull()
    # Equal documents, the usual case, aren't taken apart.
    changed = j.filter(both & (F.to_json("_e_document") != F.to_json("_a_document")))
    sides = changed.select(*keys, F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"_{s}_document").alias("document")) for s in "ea"])))
    kind = F.regexp_replace(F.schema_of_variant("document"), r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "number")
    leaf = F.struct(kind.alias("kind"), F.col("document").cast("string").alias("text"), F.try_variant_get("document", "$", "double").alias("number"))
    e, a = F.col("e"), F.col("a")
    status = (F.when(a.isNull(), "missing_in_actual").when(e.isNull(), "missing_in_expected").when(e["kind"] != a["kind"], "type_mismatch")
              .when(F.when(e["kind"] == "number", _apart(e["number"], a["number"], tolerance)).otherwise(~e["text"].eqNullSafe(a["text"])), "mismatch"))
    leaves = (document_leaves(sides, depth).select(*keys, "path", "side", leaf.alias("leaf")).groupBy(*keys, "path")
              .agg(*[F.max(F.when(F.col("side") == s, F.col("leaf"))).alias(s) for s in "ea"])
              .select(*keys, "path", status.alias("status"), e["text"].alias("expected"), a["text"].alias("actual")).filter("status is not null"))
    none = F.lit(None).cast("string")
    one_sided = j.filter(~both).select(*keys, none.alias("path"), F.when(F.col("_a_present").isNull(), "missing_in_actual").otherwise("missing_in_expected").alias("status"),
                                       none.alias("expected"), none.alias("actual"))
    return leaves.unionByName(one_sided)


def ranked_lists(rows: DataFrame, group: str, item: str, score: str, n: int) -> DataFrame:
    """``(group, position, item)`` of the ``n`` items with the highest score per group,
    ties by item ascending."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(item))
    return (rows.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= n).select(group, "position", item))


def diff_ranked_lists(expected: DataFrame, actual: DataFrame, group: str, item: str) -> DataFrame:
    """Compare ranked lists ``(group, position, item)``: a list missing on one side, then a
    length difference, else every position whose item differs.  A row without position stands for
    an empty list."""
    def sizes(df, side):
        return df.groupBy(group).agg(F.count("position").alias(f"_{side}_n"))

    s = sizes(expected, "e").join(sizes(actual, "a"), group, "full")
    head = (s.select(group,
                     F.when(F.col("_e_n").isNull() | F.col("_a_n").isNull(), F.lit("missing_list"))
                     .when(F.col("_e_n") != F.col("_a_n"), F.lit("length")).alias("status"),
                     F.lit(None).cast("int").alias("position"),
                     F.col("_e_n").cast("bigint").alias("expected"), F.col("_a_n").cast("bigint").alias("actual"))
            .filter(F.col("status").isNotNull()))
    same_size = s.filter(F.col("_e_n") == F.col("_a_n")).select(group)
    pos = (expected.select(group, "position", F.col(item).alias("expected"))
           .join(actual.select(group, "position", F.col(item).alias("actual")), [group, "position"])
           .join(same_size, group, "left_semi")
           .filter(~F.col("expected").eqNullSafe(F.col("actual")))
           .select(group, F.lit("mismatch").alias("status"), "position",
                   F.col("expected").cast("bigint"), F.col("actual").cast("bigint")))
    return head.unionByName(pos)
