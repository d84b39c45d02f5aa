"""Texts made up for the tests."""

import random

ODD_TEXTS = [None, "", " ", "\n\n", "a", "é" * 70, "1 " * 3000, "x" * 200_000, "9" * 50_000, "a.b " * 9000,
             " line ", "one two\x0bthree\x1cfour", "ÉTÉ ß 漢字 😀"]


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def text(seed: int, n: int, letters: str = "abcdefghij") -> str:
    return " ".join(words(random.Random(seed), n, letters))


def clashing(spark, rows, schema: str):
    """A frame with columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, schema)
    for name in ("row", "key", "m", "spans", "slice", "digest", "class", "bin", "size", "kept", "stratum", "target"):
        if name not in df.columns:
            df = df.withColumn(name, df[df.columns[0]].cast("string"))
    return df
