"""Small document tables with the odd rows that every operator has to take. All text is made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept string, bits long, _doc long"


def words(rng: random.Random, n: int, vocabulary: int = 60) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def texts() -> list:
    """Null, empty and blank texts, copies, shared passages, runs of one word, and a very long text."""
    rng = random.Random(5)
    passage, base = words(rng, 90, 900), words(rng, 150, 900)
    return [
        None, "", " \n\t ", "123 ***", "one", base, base, base + " end", "start " + base,
        *(f"{words(rng, 20)}\n{passage}\n{words(rng, 15)}" for _ in range(6)),
        "same " * 200, "same " * 120 + "other", "éa ß中文 😀 " * 30, "x" * 900, "y" + "x" * 700,
        words(rng, 20_000, 5000), None, "",
    ]


def documents(spark):
    """The texts with clashing extra columns, null sources and languages."""
    rows = [(k * 3 + 1, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", "?", 1, 2) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4, "doc_id")


def none(spark):
    return spark.createDataFrame([], SCHEMA)
