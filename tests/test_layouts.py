"""Image layouts, label encoding, summary totals and the wide matrix."""

import random

import pytest
from pyspark.sql import functions as F

from inkwell.operators import evaluation as E
from inkwell.operators import pixels as P
from inkwell.operators import sampling as S


def test_wide_columns_coerced_in_numeric_order(spark):
    names = [f"pixel_{i}" for i in range(784)]
    shuffled = names[:]
    random.Random(3).shuffle(shuffled)
    row = [float(int(n.split("_")[1])) for n in shuffled]
    df = spark.createDataFrame([row], ", ".join(f"{n} double" for n in shuffled))
    got = P.coerce_pixels(df).first()["pixels"]
    assert got == [float(i) for i in range(784)]
    positional = spark.createDataFrame([(7, 1.0, 2.0)], "id int, a double, b double")
    assert P.coerce_pixels(positional, keys=("id",)).first()["pixels"] == [1.0, 2.0]


def test_shapes_accepted_and_rejected(spark):
    flat = [float(i % 256) for i in range(784)]
    grid = [flat[r * 28:(r + 1) * 28] for r in range(28)]
    df = spark.createDataFrame([(1, grid), (2, grid[:27]), (3, None)], "id int, pixels array<array<double>>")
    out = {r["id"]: r for r in P.validate_shape(df, on_error="quarantine").collect()}
    assert out[1]["pixels"] == flat and out[1]["shape_error"] is None
    assert out[2]["shape_error"] == "shape" and out[3]["shape_error"] == "null"
    with pytest.raises(Exception):
        P.validate_shape(df, on_error="raise").collect()
    cube = spark.createDataFrame([(1, [grid])], "id int, pixels array<array<array<double>>>")
    assert P.validate_shape(cube).first()["pixels"] == flat
    back = spark.createDataFrame([(flat,)], "p array<double>").select(P.reshape_pixels(F.col("p"), "channels")).first()[0]
    assert back == [grid]


def test_label_encoding_rejects_unknown_names(spark):
    labels = spark.createDataFrame([(0, "a"), (1, "b c")], "label_id int, class_name string")
    rows = spark.createDataFrame([("a",), ("b c",)], "class_name string")
    assert sorted(r["label_id"] for r in P.encode_labels(rows, labels).collect()) == [0, 1]
    with pytest.raises(Exception):
        P.encode_labels(spark.createDataFrame([("x",)], "class_name string"), labels).collect()


def test_split_summary_totals(spark):
    summary = spark.createDataFrame([(0, "a", 10, 10, 8, 2), (1, "b", 0, 0, 0, 0)],
                                    "label_id int, class_name string, rows_available long, used_total long, "
                                    "train_rows long, validation_rows long")
    total = [r for r in S.with_totals(summary).collect() if r["class_name"] == "total"][0]
    assert (total["rows_available"], total["train_rows"], total["validation_rows"]) == (10, 8, 2)


def test_wide_confusion_has_every_predicted_column(spark):
    cells = spark.createDataFrame([("r", 0, 0, 2), ("r", 0, 1, 1), ("r", 1, 1, 1), ("r", 1, 0, 0)],
                                  "run_id string, true_id int, pred_id int, n long")
    wide = {r["true_id"]: r for r in E.confusion_wide(cells, 3).collect()}
    assert (wide[0]["0"], wide[0]["1"], wide[0]["2"]) == (2, 1, 0)
