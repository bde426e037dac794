import random

import pytest

ID_TEXT = "doc_id long, text string"


@pytest.fixture(scope="session")
def frame(spark):
    """A function from rows of id and text to a table in several partitions."""
    def make(rows, schema=ID_TEXT):
        return spark.createDataFrame(rows, schema).repartition(3)
    return make


@pytest.fixture()
def rng():
    return random.Random(7)


def noise(rng: random.Random, pieces: list[str], size: int) -> str:
    return "".join(rng.choice(pieces) for _ in range(size))
