"""Validate models against NumPy, synthetic data with known parameters, and held-out data."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, exp, lit, pmod, when, xxhash64

from tests.support import (
    make_listing,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from zoneflow.models import asking_price, linear, queries, robust, steps
from zoneflow.models.forecast import forecast_flat_prices
from zoneflow.models.income import fit_by_year
from zoneflow.models.robust import fit_robust_regression
from zoneflow.models.segments import market_segments
from zoneflow.models.store import ModelStore
from zoneflow.models.validation import cross_validate
from zoneflow.plans.features import export_features
from zoneflow.plans.queries import model_train_evaluate
from zoneflow.plans.training import run_training, split_features
from zoneflow.plans.views import Views
from zoneflow.sources.scratch import materialize


def features(spark, points):
    rows = [(f"N{i}", "same name", price, rfd) for i, (price, rfd) in enumerate(points)]
    return create_df(
        spark,
        "id_neighborhood string, neighborhood string, price double, rfd double",
        rows,
    )


def train(spark, tmp_path, points):
    export_features(features(spark, points), f"{tmp_path}/features")
    return run_training(spark, f"{tmp_path}/features", f"{tmp_path}/models")


def test_training_recovers_exact_coefficients_and_saves_model(spark, tmp_path):
    result = train(
        spark,
        tmp_path,
        [(price * 1e4, 40 + price) for price in range(50)] + [(None, 1.0)],
    )
    assert result.count() == 50
    assert result.select("slope", "intercept", "rmse", "r2").first() == pytest.approx(
        (1e-4, 40, 0, 1), abs=1e-9
    )

    store = ModelStore(spark, f"{tmp_path}/models")
    assert re.search(r"_\d{8}T\d{6}$", *store.versions())
    predictions_df = linear.predict(store.load_latest(), result.select("price"))
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        result, "price", "prediction"
    )


def test_training_saves_preview_and_metrics_with_model(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "zoneflow"):
        result = train(
            spark, tmp_path, [(float(price), float(price**2)) for price in range(30)]
        )
    store = ModelStore(spark, f"{tmp_path}/models")
    report = store.read_report(*store.versions())
    assert report.pop("preview") == [
        {"neighborhood": "same name", "price": n, "rfd": n**2} for n in range(10)
    ]
    assert report.pop("test_rows") == result.where("data_split = 'test'").count()
    assert report == result.select("slope", "intercept", "rmse", "r2").first().asDict()
    assert "'rfd': 81.0" in caplog.text and "'rmse'" in caplog.text


def test_split_assignment_is_stable_when_feature_values_change(spark):
    before = features(spark, [(float(price), 1.0) for price in range(100)])
    before = before.withColumn("neighborhood", col("id_neighborhood"))
    after = before.withColumn("price", col("price") + 0.5)
    assert_same_rows(
        *[
            collect_sorted_rows(split_features(df), "neighborhood", "data_split")
            for df in (before, after)
        ]
    )


def test_training_with_constant_price_saves_no_model(spark, tmp_path):
    result = train(spark, tmp_path, [(5.0, float(rfd)) for rfd in range(20)])
    assert (
        collect_sorted_rows(result, "prediction", "slope", "intercept", "rmse", "r2")
        == [(None,) * 5] * 20
    )
    assert ModelStore(spark, f"{tmp_path}/models").load_latest() is None


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = features(spark, [(float(price), 1.0) for price in range(2500)])
    split = collect_sorted_rows(split_features(df))
    assert (
        split
        == collect_sorted_rows(split_features(df.repartition(7)))
        != collect_sorted_rows(split_features(df, seed=11))
    )
    assert np.mean([row[-1] == "train" for row in split]) == pytest.approx(
        0.8, abs=2 / math.sqrt(2500)
    )


def test_training_pipeline_and_individual_steps_match_numpy(spark, medium_tables):
    result = model_train_evaluate(spark, medium_tables).toPandas()
    train_pdf, test_pdf = (
        result[result.data_split == split] for split in ("train", "test")
    )
    slope, intercept = np.polyfit(train_pdf.price, train_pdf.rfd, 1).tolist()
    mse = float(((test_pdf.rfd - intercept - slope * test_pdf.price) ** 2).mean())
    rmse = math.sqrt(mse)
    r2 = 1 - mse / float(test_pdf.rfd.var(ddof=0))
    assert np.allclose(
        result[["slope", "intercept", "rmse", "r2"]],
        [slope, intercept, rmse, r2],
        rtol=1e-8,
        atol=0,
    )

    assert_same_rows(
        collect_sorted_rows(steps.ml_rmse(spark, medium_tables)),
        [(len(test_pdf), rmse)],
    )
    assert_same_rows(
        collect_sorted_rows(steps.ml_r2(spark, medium_tables)), [(len(test_pdf), r2)]
    )
    for step in (steps.ml_coefficients, steps.ml_save_model):
        assert_same_rows(
            collect_sorted_rows(step(spark, medium_tables)),
            [("intercept", intercept), ("price", slope)],
        )
    vectors = collect_sorted_rows(
        steps.ml_assemble_features(spark, medium_tables), "features", "rfd"
    )
    assert_same_rows(
        [(*vector, rfd) for vector, rfd in vectors],
        result[["price", "rfd"]].values.tolist(),
    )


def test_model_store_lists_committed_versions_chronologically(spark, tmp_path):
    for timestamp in ("31012020T000000", "01022020T000000"):
        (tmp_path / f"income_model_{timestamp}").mkdir()
        (tmp_path / f"income_model_{timestamp}" / "_SUCCESS").touch()
    (tmp_path / "income_model_01012999T000000").mkdir()
    store = ModelStore(spark, str(tmp_path))
    model = linear.fit_linear(features(spark, [(0, 0), (1, 1)]), ["price"], "rfd")
    saved_paths = [store.save(model), store.save(model)]
    assert [Path(path).name[-15:-7] for path in store.versions()[:2]] == [
        "31012020",
        "01022020",
    ]
    assert store.versions()[2:] == saved_paths


def test_fit_linear_returns_none_for_collinear_features(spark):
    df = features(spark, [(float(n), float(n % 3)) for n in range(9)]).withColumn(
        "twin", 0.1 * col("price") + 7
    )
    assert linear.fit_linear(df, ["price", "twin"], "rfd") is None


def test_fit_by_year_returns_nulls_for_constant_columns(spark):
    rows = [
        (1, 5.0, 10.0),
        (1, 6.0, 10.0),
        (2, 0.1, 10.0),
        (2, 0.1, 20.0),
        (2, 0.1, 40.0),
    ]
    result = fit_by_year(
        create_df(spark, "year bigint, rfd double, total_eur_m2 double", rows)
    )
    assert_same_rows(
        collect_sorted_rows(result), [(1, 2, None, None, None), (2, 3, 0.0, 0.1, None)]
    )


def validate(spark, points_by_district):
    district_ids = [
        district for district, points in points_by_district.items() for _ in points
    ]
    lookup_df = create_df(
        spark,
        "id_neighborhood string, id_district string",
        [(f"N{n}", d) for n, d in enumerate(district_ids)],
    )
    result = cross_validate(
        features(spark, sum(points_by_district.values(), [])), lookup_df
    )
    return {row.id_district: (row.slope, row.intercept) for row in result.collect()}


def test_cross_validation_fit_ignores_outliers_in_held_out_district(spark):
    fits = validate(
        spark,
        {"a": [(1, 3), (2, 5)], "b": [(3, 7)], "absurd": [(1e15, -1e18), (2.5, 1e17)]},
    )
    assert fits["absurd"] == pytest.approx((2, 1))


def test_cross_validation_fit_is_null_when_training_prices_are_constant(spark):
    fits = validate(
        spark,
        {"a": [(0.1, 3)], "b": [(0.1, 4)], "c": [(0.1, 5)], "different": [(0.7, 9)]},
    )
    assert [district for district, fit in fits.items() if fit == (None, None)] == [
        "different"
    ]


def test_robust_regression_minimizes_huber_loss(spark):
    rng = np.random.default_rng(1)
    price = rng.lognormal(12.5, 0.8, 400)
    rfd = 40 + price / 5000 + 10 * rng.standard_t(1.5, 400)
    result = fit_robust_regression(
        features(spark, zip(price, rfd, strict=True))
    ).first()

    coefficients = np.polyfit(price, rfd, 1)
    threshold = 1.35 * np.sqrt(np.mean((rfd - np.polyval(coefficients, price)) ** 2))
    for _ in range(500):
        error = np.abs(rfd - np.polyval(coefficients, price))
        coefficients = np.polyfit(
            price, rfd, 1, w=np.sqrt(threshold / np.maximum(error, threshold))
        )
    loss = np.where(
        error <= threshold, error**2 / 2, threshold * (error - threshold / 2)
    ).sum()
    assert result == pytest.approx((400, threshold, *coefficients, loss), rel=1e-8)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, *[None] * 4)),
        ([(1, 1), (1, 2)], (2, *[None] * 4)),
        ([(1, 3), (2, 5), (3, 7)], (3, 0.0, 2.0, 1.0, 0.0)),
    ],
)
def test_robust_regression_handles_degenerate_input(spark, points, expected):
    assert_same_rows(
        collect_sorted_rows(fit_robust_regression(features(spark, points))), [expected]
    )


def test_robust_regression_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(robust, "_TOLERANCE", -1)
    with pytest.raises(ArithmeticError, match="stopped improving"):
        fit_robust_regression(
            features(spark, [(1, 1), (2, 3), (3, 2), (4, 40), (5, 5)])
        )


def test_segments_are_independent_of_partitioning_and_row_order(spark):
    def hash_uniform(seed):
        return pmod(xxhash64(lit(seed), "id"), lit(10**6)) / 1e6

    def summarize_segments(ids_df):
        df = ids_df.select(
            "id",
            exp(11 + 3 * hash_uniform(1)).alias("price"),
            (60 * hash_uniform(1) + 80 * hash_uniform(2)).alias("rfd"),
        )
        return collect_sorted_rows(
            market_segments(df)
            .groupBy("segment")
            .agg(count("*"), bit_xor(xxhash64("id")))
        )

    input_dfs = [
        spark.range(0, 200_000, 1, 1),
        spark.range(0, 200_000, 1, 7),
        spark.range(199_999, -1, -1, 16),
    ]
    assert len({tuple(summarize_segments(ids_df)) for ids_df in input_dfs}) == 1


def test_segments_converge_with_lower_inertia_than_price_quintiles(
    spark, medium_tables
):
    pdf = queries.neighborhood_segments(spark, medium_tables).toPandas()
    centroids = pdf.groupby("segment")[["price", "rfd"]].mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4, 5]
        and centroids.price.is_monotonic_increasing
    )
    assert np.allclose(pdf[["centre_price", "centre_rfd"]], centroids.loc[pdf.segment])

    stddevs = pdf[["price", "rfd"]].std()
    points = pdf[["price", "rfd"]] / stddevs
    distances = ((points.values[:, None] - (centroids / stddevs).values) ** 2).sum(
        axis=2
    )
    assert np.mean(distances.argmin(axis=1) + 1 == pdf.segment) >= 0.98
    quintiles = (pdf.price.rank(method="first") - 1) * 5 // len(pdf)
    segment_residuals, quintile_residuals = (
        points - points.groupby(by).transform("mean") for by in (pdf.segment, quintiles)
    )
    assert np.linalg.norm(segment_residuals) <= np.linalg.norm(quintile_residuals)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(0.1, 0.3)] * 7,
        [(1, 1)] * 50 + [(1, 2), (3, 1)],
        [(5, rfd) for rfd in range(8)],
    ],
    ids=["no rows", "one point", "three points", "constant price"],
)
def test_segment_count_is_capped_by_distinct_points(spark, points):
    segments = collect_sorted_rows(market_segments(features(spark, points)), "segment")
    assert len(segments) == len(points)
    assert {segment for (segment,) in segments} == set(
        range(1, min(5, len(set(points))) + 1)
    )


def test_asking_price_model_beats_baseline_on_test_set(spark, medium_tables):
    pdf = queries.listing_price_model(spark, medium_tables).toPandas()
    train_pdf, test_pdf = (pdf[pdf.data_split == split] for split in ("train", "test"))
    assert len(train_pdf) / len(pdf) == pytest.approx(0.8, abs=2 / math.sqrt(len(pdf)))
    assert (
        pdf.property_code.is_unique and np.isfinite(np.log(pdf.predicted_price)).all()
    )
    baseline = test_pdf["size"] * (train_pdf.price / train_pdf["size"]).median()
    error, baseline_error = (
        (predicted / test_pdf.price - 1).abs().median()
        for predicted in (test_pdf.predicted_price, baseline)
    )
    assert error <= 0.5 * baseline_error


@pytest.mark.parametrize("slip_share", [0, 0.1])
def test_asking_price_model_is_accurate_across_town_price_levels(
    spark, tmp_path, slip_share
):
    rng, listings = random.Random(9), []
    for i in range(3000):
        size, town = rng.uniform(40, 150), i % 3
        price = size * (400, 2500, 15_000)[town] * rng.gauss(1, 0.03)
        # Inject synthetic outliers: placeholder prices and extra-digit typos.
        price = rng.choice([1.0, 10 * price]) if rng.random() < slip_share else price
        location = {
            "municipality": f"town {town}",
            "latitude": 40.0 + town,
            "district": None,
            "neighborhood": None,
        }
        listings.append(make_listing(str(i), price=price, size=size, **location))
    views = Views.of_tables(spark, write_tables(tmp_path, listings=listings))
    store = ModelStore(spark, f"{tmp_path}/m")
    predictions_df = asking_price.train_and_evaluate(
        views.current_adverts(*asking_price.EXTRA_COLUMNS), store
    )
    test_pdf = predictions_df.where("data_split = 'test'").toPandas()
    error = (test_pdf.predicted_price / test_pdf.price - 1).abs().median()
    report = store.read_report(*store.versions())
    assert (
        error < 0.03
        and report["test_error"] == pytest.approx(error, rel=0.02)
        and report["baseline_error"] > 0.8
    )


def test_held_out_prices_do_not_leak_into_asking_price_model(
    spark, odd_tables, tmp_path
):
    listings = materialize(
        Views.of_tables(spark, odd_tables).current_adverts(*asking_price.EXTRA_COLUMNS)
    )
    factor = when(
        linear.data_split(linear.DEFAULT_SEED, "property_code") == "test", 3
    ).otherwise(1)
    original, perturbed = (
        collect_sorted_rows(
            asking_price.train_and_evaluate(df, ModelStore(spark, str(tmp_path))),
            "property_code",
            "predicted_price",
        )
        for df in (listings, listings.withColumn("price", col("price") * factor))
    )
    assert_same_rows(perturbed, original)


def test_forecast_intervals_have_nominal_coverage_on_synthetic_data(spark):
    rng = random.Random(8)
    district_levels = [rng.gauss(12.5, 0.4) for _ in range(60)]
    levels = {n: district_levels[n % 60] + rng.gauss(0, 0.15) for n in range(600)}
    listing_rows = [
        (
            f"N{n}",
            f"{n}-{index}",
            month,
            math.exp(level + 0.005 * month + rng.gauss(0, 0.3)),
        )
        for n, level in levels.items()
        for index, month in enumerate(
            rng.choices(range(12), k=rng.choice([0, 1, 3, 40]))
        )
    ]
    listings = create_df(
        spark,
        "id_neighborhood string, property_code string, months int, price double",
        listing_rows,
    )
    listings = listings.selectExpr(
        "*",
        "add_months(DATE '2021-01-10', months) AS extract_date",
        "'sale' AS operation",
        "'flat' AS property_type",
    )
    neighborhood_rows = [(f"N{n}", "name", f"D{n % 60}") for n in levels]
    neighborhoods = create_df(
        spark,
        "id_neighborhood string, name string, id_district string",
        neighborhood_rows,
    )
    pdf = forecast_flat_prices(listings, neighborhoods).toPandas()

    assert len(pdf) == 3 * 600
    assert set(zip(pdf.year, pdf.month, strict=True)) == {
        (2022, 1),
        (2022, 2),
        (2022, 3),
    }
    true_prices = np.exp(
        pdf.id_neighborhood.str[1:].astype(int).map(levels)
        + 0.005 * (11 + pdf.months_ahead)
    )
    assert true_prices.between(pdf.price_low, pdf.price_high).mean() == pytest.approx(
        0.8, abs=0.06
    )
    weights = pdf.groupby("adverts").district_weight.mean()
    assert weights[0] == 1 and weights.is_monotonic_decreasing and weights[40] < 0.15


def test_prediction_intervals_have_nominal_coverage_in_backtest(spark, medium_tables):
    views = Views.of_tables(spark, medium_tables)
    listings = materialize(views.listings())
    before_cutoff = col("extract_date") < "2022-10-01"
    forecasts = forecast_flat_prices(
        listings.where(before_cutoff), views.neighborhoods
    ).drop("price")
    holdout_df = listings.where(~before_cutoff).where(
        "operation = 'sale' AND property_type = 'flat' AND price > 1"
    )
    pdf = (
        holdout_df.withColumn("month", F.month("extract_date"))
        .join(forecasts, ["id_neighborhood", "month"])
        .toPandas()
    )
    assert pdf.price.between(pdf.flat_low, pdf.flat_high).mean() == pytest.approx(
        0.8, abs=0.08
    )


def test_forecast_shrinks_toward_market_mean_without_district_data(spark):
    prices = [("known", 100.0), ("orphan", 10_000.0), ("unpriced orphan", 1.0)]
    listings = create_df(
        spark, "id_neighborhood string, price double", prices
    ).selectExpr(
        "*",
        "'A' property_code",
        "DATE '2021-01-10' extract_date",
        "'sale' operation",
        "'flat' property_type",
    )
    neighborhood_rows = [
        ("known", "name", "D1"),
        ("in an empty district", "name", "D2"),
    ]
    neighborhoods = create_df(
        spark,
        "id_neighborhood string, name string, id_district string",
        neighborhood_rows,
    )
    pdf = (
        forecast_flat_prices(listings, neighborhoods, months=1)
        .toPandas()
        .set_index("id_neighborhood")
    )
    assert (
        len(pdf) == 4
        and (pdf.price_low < pdf.price).all()
        and (pdf.price < pdf.price_high).all()
    )
    assert pdf.price[
        ["known", "in an empty district", "unpriced orphan"]
    ].tolist() == pytest.approx([100, 1000, 1000])
    assert 1000 < pdf.price["orphan"] < 10_000
    assert forecast_flat_prices(listings.limit(0), neighborhoods).count() == 0
