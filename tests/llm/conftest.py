import re
from itertools import cycle, islice
from pathlib import Path

import pytest
from pyarrow import parquet

from sluicebox.llm import near_duplicates
from sluicebox.operators.joins import lookup_join
from tests.compare import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, table


@pytest.fixture(scope="session")
def ordinary(extracts) -> Path:
    return extracts / "sf0.01"


@pytest.fixture(scope="session", params=["ordinary", "odd", "empty"])
def corpus(request, ordinary, tmp_path_factory) -> Path:
    """Return a data folder containing a typical, edge-case or empty corpus."""
    if request.param == "ordinary":
        return ordinary
    count = len(EDGE_CASE_TEXTS)
    edge_cases = table(
        EDGE_CASE_TEXTS,
        ids=[(-3) ** (3 * index) for index in range(count)],
        langs=list(islice(cycle(["aa", None, "bb"]), count)),
        sources=list(islice(cycle(["web", None, "", "É", "zine"]), count)),
    )
    folder = tmp_path_factory.mktemp(request.param)
    parquet.write_table(
        edge_cases if request.param == "odd" else edge_cases[:0],
        folder / "documents.parquet",
    )
    return folder


@pytest.fixture
def variant_joins(monkeypatch) -> list[str]:
    """Record the join strategies Spark plans for wildcard variants of fingerprints."""
    join_strategies = []

    def lookup_join_spy(facts, lookup, *args):
        join_strategies.extend(
            re.findall(r"(\w+Join) .*wildcard", physical_plan(lookup))
        )
        return lookup_join(facts, lookup, *args)

    monkeypatch.setattr(near_duplicates, "lookup_join", lookup_join_spy)
    return join_strategies
