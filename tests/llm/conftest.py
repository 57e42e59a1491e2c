import os
import random

import pytest
from pyspark.sql import functions as F

WORDS = "the of and river stone light under very small green door opens when nobody looks back again".split()


@pytest.fixture(scope="session", autouse=True)
def package_for_tasks(spark):
    """Tasks import the package from this checkout, wherever the tests are started."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: passages shared at random, copies, and every odd kind of row."""
    rng = random.Random(7)
    passages = [" ".join(rng.choices(WORDS, k=30)) for _ in range(6)]
    rows = []
    for k in range(60):
        parts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))), rng.choice(passages), " ".join(rng.choices(WORDS, k=5))]
        rng.shuffle(parts)
        rows.append((k, rng.choice(["\n", "  ", " "]).join(parts)))
    rows += [(100 + k, rows[3][1]) for k in range(4)]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (204, "é ü 好 👍 " * 40), (205, "x" * 3000)]
    rows += [(206, " ".join(rng.choices(WORDS, k=30_000))), (207, "go stop " * 300)]
    rows += [(None, rows[3][1]), (None, None), rows[5], rows[5], (7, "another text with the id of an earlier row " * 4)]
    return rows


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with more columns, named like those that operators use inside."""
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    names = ("doc", "row_key", "text_key", "spans", "key", "kind", "component", "ids", "base", "failed")
    return df.select("*", *[F.lit("clash").alias(name) for name in names])


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
