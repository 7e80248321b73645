import math
from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sluicebox.llm.mixing import allocate_capped_targets, mix_sources, explode_copies
from sluicebox.llm.queries import source_mix
from tests.compare import assert_same_rows, to_records, rows
from tests.llm.corpus import (
    assert_clashing_columns_untouched,
    read_stored_documents,
    with_clashing_columns,
)

WEIGHTS = {"hot": 1, "small": 1, None: 2}


@pytest.fixture
def sized(spark):
    source_expr = (
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 = 6 THEN 'small' END AS source"
    )
    tokens_expr = "int(exp(pmod(hash(id), 700) / 100)) AS tokens"
    return spark.range(20_000).selectExpr("id AS doc_id", source_expr, tokens_expr)


def group_by_source(mix):
    groups = defaultdict(list)
    for row in to_records(mix):
        groups[row["source"]].append(row)
    return groups


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = np.array([10, 100, 1000, 0, 50])
    weights = np.array([5.0, 2, 1, 5, 0])
    assert allocate_capped_targets(sizes, weights, 620, 2).tolist() == [
        20,
        200,
        400,
        0,
        0,
    ]
    assert allocate_capped_targets(sizes, weights, 10**6, 2).tolist() == [
        20,
        200,
        2000,
        0,
        0,
    ]


@pytest.mark.parametrize("power", [1, 0])
def test_sampling_rates_meet_target_with_one_exponential_tilt_per_source(sized, power):
    mix = mix_sources(sized, WEIGHTS, "tokens", max_copies=3, length_power=power)
    for group in group_by_source(mix).values():
        target = group[0]["target"]
        max_size = max(row["size"] for row in group)
        assert sum(row["rate"] * row["size"] for row in group) == pytest.approx(
            target, 2e-4
        )
        tilts = [
            math.log(row["rate"]) / row["size"] ** power
            for row in group
            if row["rate"] < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts), 1e-4)
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in group)
        assert (
            abs(sum(row["copies"] * row["size"] for row in group) - target)
            <= max_size / 2
        )
        assert sum(row["copies"] for row in group) == pytest.approx(
            sum(r["rate"] for r in group), 0.02
        )


def test_rounding_depends_on_seed_but_not_partitioning(sized):
    baseline, repartitioned = (
        mix_sources(docs, WEIGHTS, "tokens") for docs in (sized, sized.repartition(3))
    )
    assert_same_rows(baseline, repartitioned)
    reseeded = mix_sources(sized, WEIGHTS, "tokens", seed=1)
    assert rows(reseeded, "doc_id", "copies") != rows(baseline, "doc_id", "copies")


def test_short_documents_offset_rounding_error_of_long_document(spark):
    tokens_expr = "if(id < 24, 20000, 20 + pmod(hash(id), 200)) AS tokens"
    docs = spark.range(7200).selectExpr(
        "id AS doc_id", "string(id % 24) AS source", tokens_expr
    )

    def compute_relative_errors(tolerance):
        weights = dict.fromkeys(map(str, range(24)), 1)
        mix = mix_sources(
            docs, weights, "tokens", 1.5, length_power=0, tolerance=tolerance
        )
        groups = [group for _, group in sorted(group_by_source(mix).items())]
        assert all(row["copies"] in (1, 2) for group in groups for row in group)
        target_ratios = [
            sum(row["copies"] * row["size"] / row["target"] for row in group)
            for group in groups
        ]
        return np.abs(np.array(target_ratios) - 1)

    loose_errors = compute_relative_errors(1)
    tight_errors = compute_relative_errors(1e-3)
    assert (
        loose_errors.max() > 0.01
        and tight_errors.max() < 1e-3
        and (tight_errors <= loose_errors + 1e-9).all()
    )


def test_mix_sources_handles_edge_case_rows(spark):
    input_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -1),
        (4, "no", 15),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(input_rows, "doc_id long, source string, n int")
    )
    mix = mix_sources(docs.withColumn("size", lit("old")), {"a": 1, "absent": 9}, "n")
    copies = explode_copies(mix)
    assert_clashing_columns_untouched(copies)
    assert rows(copies, "doc_id", "copy") == [
        (None, 0),
        (None, 1),
        *[(1, 0)] * 2,
        *[(1, 1)] * 2,
    ]


def test_each_source_is_within_half_a_document_of_capped_target(spark, corpus):
    docs = read_stored_documents(corpus)
    groups = group_by_source(source_mix(spark, str(corpus)))
    assert sorted(row["doc_id"] for group in groups.values() for row in group) == list(
        docs
    )
    sources = sorted(groups, key=lambda source: (source is None, source))
    budget_error, targets_per_weight = 0, set()
    for source, weight in zip(sources, cycle([5, 2, 1])):
        group, target = groups[source], groups[source][0]["target"]
        sizes = [
            len((docs[row["doc_id"]]["text"] or "").encode().split()) for row in group
        ]
        assert [(r["size"], r["source_size"]) for r in group] == [
            (n, sum(sizes)) for n in sizes
        ]
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in group)
        assert abs(sum(row["taken"] for row in group) - target) <= max(sizes) / 2
        budget_error += target - 1.5 * sum(sizes)
        if target != 2 * sum(sizes):
            targets_per_weight.add(round(target / weight, 3))
    assert budget_error == pytest.approx(0, abs=0.01) and len(targets_per_weight) <= 1
