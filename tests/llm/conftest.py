from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that turns texts into documents, with columns whose names the operators use themselves."""
    def make(texts: list[str | None], **columns):
        rows = [(i, t, *(v[i] for v in columns.values()), "x", -1.0, None) for i, t in enumerate(texts)]
        kinds = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id bigint, text string{kinds}, key string, size double, id int").repartition(3)

    return make
