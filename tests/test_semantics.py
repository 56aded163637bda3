"""Edge cases of the easy-to-get-wrong semantics, on rows built by the tests."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from inkwell.functions.text import class_entries, percent_encode, safe_identifier, shortest_decimal
from inkwell.operators import drawings as D
from inkwell.operators import evaluation as E
from inkwell.operators import runs as R
from inkwell.operators import sampling as S
from inkwell.operators.models import with_predictions

RUN_COLS = ("run_id string, run_name string, user_name string, started_at timestamp, ended_at timestamp, "
            "status string, classes_csv string, samples_per_class string, val_ratio string, epochs string, "
            "batch_size string, learning_rate string, seed string, table_prefix string, use_gpu string")


def run_row(run_id, classes, spc="1000", ratio="0.2", epochs="5", batch="256", lr="0.001", seed="42",
            prefix="t", gpu="cpu"):
    return (run_id, "r", "u@example.invalid", datetime(2026, 3, 1), None, "FINISHED", classes, spc, ratio,
            epochs, batch, lr, seed, prefix, gpu)


def test_class_list_trims_unicode_space_and_drops_blanks(spark):
    df = spark.createDataFrame([(" a, ,b c,",), ("\tx　,Kite,kite",), ("a,a",)], "csv string")
    got = [r[0] for r in df.select(class_entries(F.col("csv"))).collect()]
    assert got == [["a", "b c"], ["x", "Kite", "kite"], ["a", "a"]]
    runs = spark.createDataFrame([run_row("r1", " a, ,b c,"), run_row("r2", "a,a")], RUN_COLS)
    labels = sorted(tuple(r) for r in R.label_dictionary(runs).collect())
    assert labels == [("r1", 0, "a"), ("r1", 1, "b c")]
    assert [r["run_id"] for r in R.rejected_class_lists(runs).collect()] == ["r2"]


@pytest.mark.parametrize("used,ratio,expected", [(12000, 0.2, 2400), (1002, 0.25, 250), (1006, 0.25, 252),
                                                 (2, 0.2, 1), (1, 0.2, 1), (0, 0.2, 0)])
def test_validation_size_rounds_half_even_with_floor_one(spark, used, ratio, expected):
    got = spark.range(1).select(S.validation_size(F.lit(used), F.lit(ratio))).first()[0]
    assert got == expected


def _scored(spark, rows, classes):
    runs = spark.createDataFrame([run_row("r", ",".join(classes))], RUN_COLS)
    logits = spark.createDataFrame(rows, "run_id string, drawing_id long, label_id int, logits array<float>")
    return E.scored_rows(runs, logits), R.accepted_class_lists(runs), R.label_dictionary(runs)


def test_softmax_argmax_and_loss_on_ties(spark):
    scored, _, names = _scored(spark, [("r", 1, 0, [1.0, 3.0, 3.0])], ["a", "b", "c"])
    p = E.class_probabilities(scored).first()["probabilities"]
    assert [round(x, 6) for x in p] == [0.063379, 0.468311, 0.468311]
    pred = E.predicted_class_confidence(scored, names).first()
    assert pred["predicted_label_id"] == 1 and pred["predicted_class"] == "b"
    assert round(E.row_cross_entropy(scored).first()["loss"], 6) == 2.758624
    top = E.top_k_classes(scored, names, 5).orderBy("rank").collect()
    assert [r["label_id"] for r in top] == [1, 2, 0]


def test_nan_and_wrong_length_logits_are_excluded(spark):
    rows = [("r", 1, 0, [1.0, 2.0]), ("r", 2, 1, [float("nan"), 1.0, 0.0]), ("r", 3, 1, [0.0, 1.0, 0.0]),
            ("r", 3, 1, [0.0, 1.0, 0.0])]
    runs = spark.createDataFrame([run_row("r", "a,b,c")], RUN_COLS)
    logits = spark.createDataFrame(rows, "run_id string, drawing_id long, label_id int, logits array<float>")
    summary = E.run_summary(E.scored_rows(runs, logits), E.excluded_counts(runs, logits)).first()
    assert summary["n_rows"] == 1 and summary["n_excluded"] == 2 and summary["val_accuracy"] == 1.0


def test_confusion_cells_metrics_and_normalised_rows(spark):
    rows = [("r", 1, 0, [5.0, 0.0, 0.0]), ("r", 2, 0, [0.0, 5.0, 0.0]), ("r", 3, 1, [0.0, 5.0, 0.0])]
    scored, lists, _ = _scored(spark, rows, ["a", "b", "c"])
    cm = E.confusion_matrix(scored, lists)
    assert cm.count() == 9 and cm.agg(F.sum("n")).first()[0] == 3
    m = {r["label_id"]: r for r in E.class_metrics(cm, lists).collect()}
    assert [m[k]["precision"] for k in range(3)] == [1.0, 0.5, 0.0]
    assert [m[k]["recall"] for k in range(3)] == [0.5, 1.0, 0.0]
    assert [m[k]["support"] for k in range(3)] == [2, 1, 0]
    assert [m[k]["f1"] for k in range(3)] == [pytest.approx(2 / 3), pytest.approx(2 / 3), 0.0]
    shares = E.normalized_confusion(cm).where("true_id = 2").collect()
    assert all(r["share"] == 0.0 for r in shares)


def test_logged_rate_is_next_epochs_rate(spark):
    runs = spark.createDataFrame([run_row("r", "a", spc="1000", epochs="5", lr="0.001")], RUN_COLS)
    got = [round(r["rate_logged"], 9) for r in R.learning_rate_schedule(runs).orderBy("epoch").collect()]
    assert got == [0.000904508, 0.000654508, 0.000345492, 0.000095492, 0.0]


def test_options_validity_and_text_forms(spark):
    runs = spark.createDataFrame([
        run_row("ok", "a,b", spc=" 1000 ", ratio=" 0.20 ", lr="0.0001"),
        run_row("ratio", "a", ratio="0.6"), run_row("batch", "a", batch="8"), run_row("epochs", "a", epochs="0"),
        run_row("text", "a", spc="1e3"), run_row("blank", " , ")], RUN_COLS)
    valid = {r["run_id"]: r["valid"] for r in R.validate_run_options(runs).collect()}
    assert valid == {"ok": True, "ratio": False, "batch": False, "epochs": False, "text": False, "blank": False}
    params = {r["parameter"]: r["value"] for r in R.run_parameter_table(runs).collect()}
    assert params["val_ratio"] == "0.2" and params["learning_rate"] == "0.0001" and params["classes"] == "a, b"
    df = spark.createDataFrame([(2.0,), (0.001,), (1e-4,), (0.1 + 0.2,)], "x double")
    assert [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()] == [
        "2.0", "0.001", "0.0001", "0.30000000000000004"]


def test_safe_table_names_and_download_addresses(spark):
    df = spark.createDataFrame([("my-table",), ("1x",), ("",), ("  ",)], "v string")
    assert [r[0] for r in df.select(safe_identifier(F.col("v"))).collect()] == [
        "my_table", "table_1x", "table", "table_"]
    enc = spark.createDataFrame([("ice cream/a*b~c+d",), ("crêpe pan",)], "v string") \
        .select(percent_encode(F.col("v"))).collect()
    assert [r[0] for r in enc] == ["ice%20cream%2Fa%2Ab~c%2Bd", "cr%C3%AApe%20pan"]


def test_nan_logits_predict_label_zero_with_nan_confidence(spark):
    df = spark.createDataFrame([([float("nan"), float("nan")],), ([1.0, 1.0],)], "logits array<double>")
    rows = with_predictions(df).collect()
    assert rows[0]["pred_id"] == 0 and math.isnan(rows[0]["confidence"])
    assert rows[1]["pred_id"] == 0 and rows[1]["confidence"] == 0.5


def _drawing_rows():
    # Made-up bitmaps for the test, including odd rows: a repeated drawing,
    # a null bitmap, a short one, an out-of-range value.
    def img(v):
        return [v] * 784
    return [
        (1, "a", 0, img(1)), (1, "a", 0, img(1)), (2, "a", 1, img(0)), (3, "b", 0, img(1)),
        (4, "b", 1, None), (5, "b", 2, [1] * 783), (6, "c", 0, [300] + [0] * 783), (7, "a b", 3, img(255)),
    ]


def test_shape_verdicts_and_strict_mode(spark):
    df = spark.createDataFrame(_drawing_rows(), "drawing_id long, class_name string, row_idx long, pixels array<smallint>")
    verdict = {r["drawing_id"]: r["reason"] for r in D.validate_pixel_shape(df).collect()}
    assert verdict == {1: None, 2: None, 3: None, 4: "null", 5: "length", 6: "range", 7: None}
    with pytest.raises(Exception):
        D.validate_pixel_shape(df, strict=True).collect()


def test_conflicting_labels_and_stats_count_each_drawing_once(spark):
    df = spark.createDataFrame(_drawing_rows(), "drawing_id long, class_name string, row_idx long, pixels array<smallint>")
    conflicts = D.conflicting_label_drawings(df).collect()
    assert [(r["first_drawing_id"], r["n_drawings"], r["class_names"]) for r in conflicts] == [(1, 2, ["a", "b"])]
    ink = {r["class_name"]: r for r in D.ink_statistics_per_class(df).collect()}
    assert ink["a"]["n_drawings"] == 2 and ink["a"]["total_intensity"] == 784
    grid = D.reshape_to_grid(df).where("drawing_id = 7").first()["grid"]
    assert len(grid) == 28 and all(len(row) == 28 for row in grid)


def test_sample_is_identical_across_partitionings(spark):
    rows = [(i, f"c{i % 3}", i // 3, [i % 256] * 784) for i in range(600)] + [(5, "c2", 1, [5] * 784)]
    df = spark.createDataFrame(rows, "drawing_id long, class_name string, row_idx long, pixels array<smallint>")
    one = sorted(tuple(r) for r in S.stratified_sample(df.coalesce(1), 50, 7).collect())
    many = sorted(tuple(r) for r in S.stratified_sample(df.repartition(7), 50, 7).collect())
    assert one == many and len(one) == 150
    ranks = sorted(r[3] for r in one if r[0] == "c0")
    assert ranks == list(range(1, 51))


def test_minibatches_cover_each_row_once_per_epoch(spark):
    keys = spark.range(1000).withColumnRenamed("id", "drawing_id")
    mb = S.epoch_minibatches(keys, epochs=3, batch_size=64, seed=1)
    sizes = mb.groupBy("epoch", "batch_id").count().collect()
    assert len(sizes) == 3 * 16
    assert sorted({r["count"] for r in sizes}) == [1000 % 64, 64]
    assert mb.select("epoch", "drawing_id").distinct().count() == 3000
    again = S.epoch_minibatches(keys.repartition(5), epochs=3, batch_size=64, seed=1)
    assert mb.exceptAll(again).count() == 0


def test_label_out_of_range_is_an_error(spark):
    runs = spark.createDataFrame([run_row("r", "a,b")], RUN_COLS)
    logits = spark.createDataFrame([("r", 1, 5, [0.0, 1.0])], "run_id string, drawing_id long, label_id int, logits array<float>")
    with pytest.raises(Exception):
        E.map_label_names(runs, logits).collect()


def test_split_leakage_matches_brute_force(spark):
    import os
    from inkwell.plans import split as SP
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    _, keys, _ = SP.split_for_run(spark, root)
    rows = SP.gather_pixels(spark.read.parquet(f"{root}/drawings.parquet"), keys).collect()
    train: dict = {}
    for r in rows:
        if r["split"] == "train":
            train.setdefault(tuple(r["pixels"]), []).append(r["label_id"])
    expected = {r["drawing_id"]: (len(train[tuple(r["pixels"])]), sorted(set(train[tuple(r["pixels"])])))
                for r in rows if r["split"] == "validation" and tuple(r["pixels"]) in train}
    got = {r["drawing_id"]: (r["n_train_copies"], r["train_labels"]) for r in SP.split_leakage(spark, root).collect()}
    assert expected and got == expected


def test_latency_percentiles_are_ranks_of_real_delays(spark):
    import os
    from inkwell.plans import serving as SV
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    first = {r["request_id"]: r for r in SV.dedupe_request_retries(spark, root).collect()}
    groups: dict = {}
    for r in first.values():
        groups.setdefault((r["model_id"], r["sent_at"].date()), []).append(r["delay_sec"])
    for r in SV.request_latency_percentiles(spark, root).collect():
        delays = sorted(groups[(r["model_id"], r["day"])])
        n = len(delays)
        assert r["n_requests"] == n and r["max_delay_sec"] == delays[-1]
        for q, col in ((0.5, "p50_delay_sec"), (0.95, "p95_delay_sec"), (0.99, "p99_delay_sec")):
            ranks = [i + 1 for i, v in enumerate(delays) if v == r[col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_grid_rows_concatenate_back_to_pixels(spark):
    df = spark.createDataFrame([(list(range(784)),)], "p array<int>")
    row = df.select(D.to_grid(F.col("p")).alias("g")).select(D.from_grid(F.col("g")).alias("back"), "g").first()
    assert row["back"] == list(range(784)) and row["g"][1][0] == 28


@pytest.mark.parametrize("bucket_chars", [1, 2, 3])
def test_bucketed_sample_equals_brute_force_on_skewed_classes(spark, bucket_chars):
    import hashlib
    rows = [(i, "hot" if i % 5 < 3 else f"c{i % 5}", i, [1] * 784) for i in range(3000)]
    rows += [(10_000 + i, "hot", i % 7, [2] * 784) for i in range(40)]
    rows += [(7, "hot", 7, [1] * 784)]
    df = spark.createDataFrame(rows, "drawing_id long, class_name string, row_idx long, pixels array<smallint>")
    got = {(r["class_name"], r["drawing_id"]): r["draw_rank"]
           for r in S.ranked_sample(S.candidates(df), 333, 9, bucket_chars).collect()}
    per_class: dict = {}
    for did, cls, idx, _ in {(r[0], r[1], r[2], 0) for r in rows}:
        key = hashlib.md5(f"9:{cls}:{idx}".encode()).hexdigest()
        per_class.setdefault(cls, []).append((key, idx, did))
    expected = {}
    for cls, items in per_class.items():
        for rank, (_, _, did) in enumerate(sorted(items)[:333], start=1):
            expected[(cls, did)] = rank
    assert got == expected
