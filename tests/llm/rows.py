"""Small texts that the tests build; all of them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {"en": ["th", "er", "ing", "on", "an", "re", "wh", "st"], "de": ["ü", "sch", "keit", "ein", "ung", "ge", "ß", "zu"]}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0, lang: str | None = "en") -> DataFrame:
    return spark.createDataFrame([(first + i, t, lang, f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def with_clashes(df: DataFrame) -> DataFrame:
    """``df`` with extra columns named like those that operators make for themselves."""
    names = ["fingerprint", "component_id", "piece", "length", "score", "lang_pred", "quality_score", "words", "key", "row", "_id"]
    for name in names:
        df = df.selectExpr("*", f"'x' as {name}")
    return df
