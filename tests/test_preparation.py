"""Test filters, enrichment and preprocessing stages against hand-computed results."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from flightlens.columns import HOLIDAY_FLAGS, NUMERIC_PREDICTORS, OTHER, STATE_COLUMNS
from flightlens.ml.features import (
    build_feature_table,
    fit_encoding,
    fit_preparation,
    prepare_modeling_flights,
    build_vectorizer,
    with_vector_parts,
)
from flightlens.ml.one_hot import CappedOneHot
from flightlens.ml.stages import MedianImputer, RareCodePooler, standardize
from flightlens.ml.vectors import FEATURES, FeatureVector
from flightlens.ml.weights import with_weights
from flightlens.operators.enrichment import (
    airport_positions,
    enrich,
    with_holiday_flags,
    with_states,
)
from flightlens.operators.holidays import federal_holidays, holidays_for_flight_years
from flightlens.operators.populations import departed_flights, modeling_flights
from flightlens.plans.inputs import read_enriched
from tests.comparing import get_physical_plan
from tests.rows import MASTER_SCHEMA, flights, table, collect_tuples


@pytest.fixture
def master(spark):
    records = [
        (9, "AAA", "XX", 1.0, 2.0),
        (2, "AAA", "YY", None, 2.0),
        (3, "BBB", None, 3.0, 4.0),
    ]
    return table(
        spark,
        MASTER_SCHEMA,
        [*records, (4, "BBB", "ZZ", 5.0, 6.0), (5, None, "NN", 7.0, 8.0)],
    )


def test_diverted_flights_count_as_departed_but_are_excluded_from_modeling(spark):
    overrides = [
        {},
        {"diverted": 1},
        {"diverted": None},
        {"cancelled": 2},
        {"cancelled": None},
    ]
    df = flights(
        spark, *overrides, {"departure_delay": None}, {"departure_delay": math.nan}
    )
    assert collect_tuples(departed_flights(df), "flight_id") == [(1,), (2,), (3,)]
    assert collect_tuples(modeling_flights(df), "flight_id") == [(1,)]
    assert collect_tuples(modeling_flights(df.drop("diverted")), "flight_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_state_lookup_uses_first_master_record_with_exact_code_match(spark, master):
    df = flights(
        spark,
        {},
        {"origin_airport": "aaa", "destination_airport": "AAA"},
        {"origin_airport": None},
    )
    assert collect_tuples(with_states(df, master), *STATE_COLUMNS) == [
        ("YY", "UNK"),
        ("UNK", "YY"),
        ("UNK", "UNK"),
    ]


def test_states_default_to_unknown_without_usable_master(spark, master):
    for airports in (
        None,
        master.drop("state"),
        master.drop("iata_code"),
        master.limit(0),
    ):
        assert collect_tuples(
            with_states(flights(spark, {}), airports), *STATE_COLUMNS
        ) == [("UNK", "UNK")]


def test_airport_positions_ignore_coordinates_from_later_duplicates(master):
    assert collect_tuples(airport_positions(master)) == [("BBB", 3.0, 4.0)]


def test_enrichment_preserves_input_columns(spark, master):
    df = flights(spark, {})
    assert enrich(df, master).columns == [*df.columns, *STATE_COLUMNS, *HOLIDAY_FLAGS]


def test_federal_holidays_match_2015_calendar(spark):
    days = [
        (f"{day:%m-%d}", observed)
        for day, observed in collect_tuples(federal_holidays(spark, 2015, 2015))
    ]
    holiday_dates = [
        "01-01",
        "01-19",
        "02-16",
        "05-25",
        "07-04",
        "09-07",
        "10-12",
        "11-11",
        "11-26",
        "12-25",
    ]
    assert days == sorted([(day, False) for day in holiday_dates] + [("07-03", True)])


def test_full_holiday_calendar_is_small_and_has_no_duplicate_dates(spark):
    days = [day for day, _ in collect_tuples(federal_holidays(spark))]
    assert len(set(days)) == len(days) < 2_000


@pytest.mark.parametrize("year", [None, 1900, 2101, 2**31 - 1])
def test_unsupported_years_have_no_holidays(spark, year):
    assert holidays_for_flight_years(flights(spark, {"year": year})).isEmpty()


def test_flags_holidays_and_holiday_eves(spark):
    expected = {
        (2015, 7, 2): (0, 1),
        (2015, 7, 3): (1, 1),
        (2015, 7, 4): (1, 0),
        (2015, 12, 31): (0, 1),
        (1999, 12, 31): (1, 1),
        (2020, 6, 19): (0, 0),
        (2022, 6, 20): (1, 0),
        (2015, 2, 30): (0, 0),
        (9999, 12, 31): (0, 0),
    }
    df = flights(
        spark,
        *[dict(zip(("year", "month", "day"), date_parts)) for date_parts in expected],
    )
    assert collect_tuples(with_holiday_flags(df), *HOLIDAY_FLAGS) == list(
        expected.values()
    )


def test_holiday_joins_are_pruned_when_flags_are_not_selected(spark):
    assert "Join" not in get_physical_plan(
        with_holiday_flags(flights(spark, {})).select("distance")
    )


def test_prepare_modeling_flights_handles_missing_optional_inputs(spark):
    minimal_df = flights(spark, {"distance": None}, {}).drop(
        "diverted", "tail_number", "year", "scheduled_time"
    )
    for df in (minimal_df, enrich(minimal_df, None)):
        assert (
            collect_tuples(
                prepare_modeling_flights(df), "distance", *STATE_COLUMNS, *HOLIDAY_FLAGS
            )
            == [(400.0, "UNK", "UNK", 0, 0)] * 2
        )


def test_imputes_missing_values_with_interpolated_median(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan]
    df = table(
        spark,
        "position int, x double, empty double",
        [(index, x, None) for index, x in enumerate(values)],
    )
    imputed = MedianImputer(inputCols=["x", "empty", "absent"]).fit(df).transform(df)
    assert collect_tuples(imputed, "x", "empty") == [
        (x, None) for x in (1.0, 2.0, 3.0, 10.0, 2.5, 2.5)
    ]


def test_rare_unseen_and_null_codes_are_pooled(spark):
    train_df = table(
        spark, "code string", [(code,) for code in [*"aaaccbb", *[None] * 9]]
    )
    pooler = RareCodePooler(inputCols=["code"], topN=2).fit(train_df)
    test_df = table(
        spark, "position int, code string", list(enumerate(["a", "b", "c", "z", None]))
    )
    assert collect_tuples(pooler.transform(test_df), "code") == [
        ("a",),
        ("b",),
        (OTHER,),
        (OTHER,),
        (OTHER,),
    ]


def test_standardize_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = table(spark, "x int, constant double", [(x, 1e9 + 0.1) for x in (1, 2, 3)])
    scaled, constant = zip(
        *collect_tuples(standardize(df, ["x", "constant"]), "z_x", "z_constant")
    )
    assert scaled == pytest.approx((-math.sqrt(1.5), 0, math.sqrt(1.5)))
    assert constant == (0, 0, 0)


@pytest.mark.parametrize(
    ("n_null", "expected"),
    [
        (
            9,
            {
                "b": [1, 0, 0],
                None: [0, 1, 0],
                "a": [0, 0, 1],
                "c": [0, 0, 1],
                "unseen": [0, 0, 0],
            },
        ),
        (
            2,
            {
                "b": [1, 0, 0],
                "c": [0, 1, 0],
                "a": [0, 0, 1],
                None: [0, 0, 1],
                "unseen": [0, 0, 0],
            },
        ),
        (0, {"b": [1, 0, 0], "c": [0, 1, 0], "a": [0, 0, 1], None: [0, 0, 0]}),
    ],
)
def test_capped_one_hot_encodes_correctly_after_save_and_load(
    spark, output, n_null, expected
):
    train_df = table(
        spark, "code string", [(code,) for code in [*"bbbcca", *[None] * n_null]]
    )
    vectorizer = FeatureVector(inputCols=["code_slot"])
    output.write_model(
        "encoder",
        PipelineModel(
            [CappedOneHot(inputCols=["code"], maxSlots=3).fit(train_df), vectorizer]
        ),
    )
    encoded = output.read_model("encoder").transform(
        table(spark, "code string", [(code,) for code in expected])
    )
    assert {
        row.code: row.features.toArray().tolist() for row in encoded.collect()
    } == expected


def test_vector_parts_match_assembled_feature_vector(spark, odd_dir):
    enriched = read_enriched(spark, odd_dir)
    df = build_feature_table(enriched, fit_preparation(enriched))
    encoding = fit_encoding(df.filter("day > 5"))
    encoded = build_vectorizer().transform(encoding.transform(df))
    vectors = dict(encoded.select("flight_id", vector_to_array("features")).collect())
    for row in with_vector_parts(df, encoding).collect():
        indicators = [
            float(slot in row.hot_slots)
            for slot in range(len(NUMERIC_PREDICTORS), row.width)
        ]
        assert vectors[row.flight_id] == row.scaled + indicators


def test_feature_vector_one_hot_encodes_categories_with_zeros_for_unseen(spark):
    df = table(
        spark, "x double, code_slot int", [(1.0, 0), (2.0, 1), (3.0, 2), (4.0, None)]
    )
    df = df.withMetadata("code_slot", {"n_slots": 3})
    assembled = FeatureVector(inputCols=df.columns).transform(df)
    assert assembled.columns == [*df.columns, FEATURES]
    vectors = [
        vector.toArray().tolist()
        for (vector,) in assembled.orderBy("x").select(FEATURES).collect()
    ]
    assert vectors == [[1, 1, 0, 0], [2, 0, 1, 0], [3, 0, 0, 1], [4, 0, 0, 0]]


def test_weights_balance_classes(spark):
    weighted = with_weights(table(spark, "label int", [(0,), (1,)]), {0: 8, 1: 2})
    assert collect_tuples(weighted, "row_weight", "boost_weight") == [
        (0.625, 1.0),
        (2.5, 4.0),
    ]
