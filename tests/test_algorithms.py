"""Test the distributed algorithms against brute force on skewed and edge-case inputs."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings
from zoneflow.operators import quantiles
from zoneflow.operators.components import connected_components
from zoneflow.operators.edit_distance import match_within_two_edits
from zoneflow.operators.nearest import nearest_neighbors
from zoneflow.operators.similarity import (
    MISS_RATE,
    choose_lsh_parameters,
    find_similar_texts,
)
from zoneflow.session import ROWS_PER_TASK_KEY


@pytest.mark.parametrize("rows_per_task", ["100000", "200"])
def test_quantiles_are_exact_with_and_without_range_narrowing(spark, rows_per_task):
    rng = random.Random(1)
    groups = {
        "skewed": [rng.lognormvariate(0, 3) for _ in range(6000)],
        "mostly tied": [5.0] * 3000 + [rng.uniform(0, 10) for _ in range(1001)],
        "two values": [1.0] * 500 + [2.0] * 500,
        "single": [4.0],
        None: [-rng.random() for _ in range(777)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, value double", rows).repartition(5)
    with settings(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
        result_df = quantiles.exact_quantiles(
            df, ["key"], "value", {"q1": 0.25, "median": 0.5}, count("value")
        )
    expected = [
        (key, len(values), *np.quantile(values, [0.25, 0.5]).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_quantile_bounds_narrow_to_task_row_limit(spark):
    values_df = spark.range(50_000).select(
        lit(0).alias("_group"), col("id").cast("double").alias("_value")
    )
    groups_df = create_df(spark, "_group int, _size bigint", [(0, 50_000)])
    _, low, high = quantiles._find_quantile_bounds(
        values_df, groups_df, 0.75, largest=50_000, limit=400
    ).first()
    assert low <= 37_499 and 37_500 <= high and high - low <= 400


def haversine_m(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)))


def test_nearest_neighbors_handles_dense_clusters_poles_and_antimeridian(spark):
    rng = random.Random(2)
    coordinates = [
        *[(41.0, 2.0)] * 100,
        *[(41.002 + rng.gauss(0, 2e-6), 2.0 + rng.gauss(0, 2e-6)) for _ in range(40)],
        *[(41.0 + rng.gauss(0, 0.003), 2.0 + rng.gauss(0, 0.003)) for _ in range(300)],
        *[(90 - rng.random() * 0.004, rng.uniform(-180, 180)) for _ in range(30)],
        *[
            (-17.0, rng.choice([1, -1]) * (180 - rng.random() * 0.004))
            for _ in range(30)
        ],
        (10.0, 10.0),
    ]
    rng.shuffle(coordinates)
    points = [
        (f"p{i}", rng.choice("aab"), *lat_lon, i)
        for i, lat_lon in enumerate(coordinates)
    ]
    df = create_df(
        spark,
        "id string, kind string, latitude double, longitude double, value int",
        points,
    )

    def brute_force_neighbors(query):
        candidates = [
            point for point in points if point[0] != query[0] and point[1] == query[1]
        ]
        matches = sorted(
            (haversine_m(query[2:4], point[2:4]), point[0], point[4])
            for point in candidates
        )
        return [match for match in matches if match[0] <= 300][:3]

    actual = nearest_neighbors(
        df, df, count=3, radius_m=300, points_per_cell=8
    ).collect()
    assert sorted(actual) == sorted(
        (query[0], brute_force_neighbors(query)) for query in points
    )


@pytest.mark.parametrize("rows_per_task", ["100000", "60"])
def test_connected_components_of_chains_stars_and_cycles(spark, rows_per_task):
    nodes = [f"n{i}" for i in range(1000)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = nodes[900:998]
    pair = nodes[998:]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise([*cycle, cycle[0]]),
        pair,
        pair[::-1],
    ]
    with settings(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
        result_df = connected_components(create_df(spark, "a string, b string", edges))
    components = (chain, star, cycle, pair)
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def edit_distance(a, b):
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def add_typos(text, rng, max_edits):
    """Apply up to ``max_edits`` random character insertions, deletions or substitutions."""
    for _ in range(max_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "é", "🏠"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def create_texts_df(spark, texts):
    return create_df(spark, "text string", [(text,) for text in sorted(texts)])


@pytest.mark.parametrize("texts_per_bucket", [200, 4])
def test_edit_distance_join_matches_brute_force(spark, texts_per_bucket):
    rng = random.Random(4)
    references = {"".join(rng.choices("abé🏠", k=rng.randint(0, 9))) for _ in range(80)}
    references |= {
        "Sant Andreu " + "".join(rng.choices("abcdef", k=3)) for _ in range(60)
    }
    texts = {add_typos(text, rng, rng.randint(0, 3)) for text in sorted(references)}
    matches_df = match_within_two_edits(
        create_texts_df(spark, texts),
        create_texts_df(spark, references),
        texts_per_bucket,
    )
    distances = [
        (text, reference, edit_distance(text, reference))
        for text in texts
        for reference in references
    ]
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_edit_distance_join_does_not_truncate_long_texts(spark):
    long_text = "".join(random.Random(5).choices("abc \n", k=8000))
    two_edits = f"X{long_text}Y"
    three_edits = f"X{long_text}YZ"
    matches_df = match_within_two_edits(
        create_texts_df(spark, [two_edits, three_edits]),
        create_texts_df(spark, [long_text]),
    )
    assert collect_sorted_rows(matches_df) == [(two_edits, long_text, 2)]


def test_similarity_join_has_high_recall_and_no_false_positives(spark):
    def jaccard(a, b):
        trigrams_a, trigrams_b = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
        )
        return (
            len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)
            if trigrams_a and trigrams_b
            else 0
        )

    rng = random.Random(6)
    references = {
        "".join(rng.choices("abcdefghij ", k=rng.randint(1, 30))) for _ in range(250)
    }
    texts = {add_typos(text, rng, rng.randint(0, 3)) for text in sorted(references)}
    expected = {
        (text, reference, jaccard(text, reference))
        for text in texts
        for reference in references
        if jaccard(text, reference) >= 0.6
    }
    actual = collect_sorted_rows(
        find_similar_texts(
            create_texts_df(spark, texts), create_texts_df(spark, references), 0.6
        )
    )
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


@pytest.mark.parametrize("known_texts", [0, 1000, 10**6, 10**10])
def test_lsh_parameters_preserve_recall_and_selectivity_at_any_scale(known_texts):
    bands, hashes_per_band = choose_lsh_parameters(known_texts, 0.6)
    assert (1 - 0.6**hashes_per_band) ** bands <= MISS_RATE
    assert known_texts * 0.1**hashes_per_band <= 1.001
