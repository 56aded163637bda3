"""Evaluation of scored validation rows: predictions, losses and metrics.

``scored_rows`` is the shared input: validation logits of runs with an
accepted class list, one row per (run, drawing), keeping only rows whose
logits are finite-or-infinite numbers (no NaN) and exactly one per class.
Each derived table is a narrow projection of it or an aggregation whose
group count is bounded by runs x classes^2, never by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import scores as S
from inkwell.operators.runs import accepted_class_lists, label_dictionary


def _checked_logits(runs: DataFrame, val_logits: DataFrame) -> DataFrame:
    """Deduplicated validation rows of accepted runs with an ``ok`` flag.

    Only each run's class count joins the rows; class names are looked up
    later, on narrowed results, so no row carries its run's name list.
    """
    pairs = val_logits.dropDuplicates(["run_id", "drawing_id"])
    lists = accepted_class_lists(runs).select("run_id", "n_classes")
    joined = pairs.join(lists, "run_id")
    ok = (F.size("logits") == F.col("n_classes")) & ~S.has_nan(F.col("logits"))
    return joined.withColumn("ok", F.coalesce(ok, F.lit(False)))


def scored_rows(runs: DataFrame, val_logits: DataFrame) -> DataFrame:
    """``run_id, drawing_id, label_id, n_classes, z (double logits), pred_id,
    _sm_max, _sm_sum``: one row per kept (run, drawing)."""
    rows = (_checked_logits(runs, val_logits).where("ok")
            .select("run_id", "drawing_id", "label_id", "n_classes",
                    S.as_double(F.col("logits")).alias("z")))
    rows = rows.withColumn("pred_id", S.argmax(F.col("z")))
    return S.with_softmax_parts(rows, "z")


def excluded_counts(runs: DataFrame, val_logits: DataFrame) -> DataFrame:
    """Per accepted run: validation pairs left out for NaN or wrong length."""
    return (_checked_logits(runs, val_logits)
            .groupBy("run_id")
            .agg(F.count_if(~F.col("ok")).alias("n_excluded")))


def with_row_loss(scored: DataFrame) -> DataFrame:
    """Per-row cross-entropy: logsumexp(z) - z[label]."""
    zl = F.try_element_at(F.col("z"), F.col("label_id") + 1)
    return scored.withColumn("loss", S.logsumexp_from_parts() - zl)


def class_probabilities(scored: DataFrame) -> DataFrame:
    return scored.select("run_id", "drawing_id", S.softmax_from_parts("z").alias("probabilities"))


def with_name(df: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Add ``name_col``: the class name of label ``id_col`` in the row's run.

    ``names`` is the label dictionary (``run_id, label_id, class_name``),
    one row per class of each run, so it stays small next to the rows.
    """
    lookup = names.select("run_id", F.col("label_id").alias(id_col), F.col("class_name").alias(name_col))
    return df.join(lookup, ["run_id", id_col], "left")


def predicted_class_confidence(scored: DataFrame, names: DataFrame) -> DataFrame:
    rows = scored.select("run_id", "drawing_id", F.col("pred_id").alias("predicted_label_id"),
                         S.confidence_from_parts().alias("confidence"))
    return with_name(rows, names, "predicted_label_id", "predicted_class").select(
        "run_id", "drawing_id", "predicted_label_id", "predicted_class", "confidence")


def row_cross_entropy(scored: DataFrame) -> DataFrame:
    return with_row_loss(scored).select("run_id", "drawing_id", "loss")


def _loss_accuracy_aggs():
    return [F.count(F.lit(1)).alias("n_rows"),
            F.avg("loss").alias("mean_loss"),
            F.avg((F.col("pred_id") == F.col("label_id")).cast("double")).alias("accuracy")]


def evaluate_loss_accuracy(scored: DataFrame) -> DataFrame:
    """Per run and true label, plus one row per run with label_id null.

    ``rollup`` computes both levels from one partial aggregation.
    """
    rows = with_row_loss(scored)
    out = (rows.rollup("run_id", "label_id").agg(*_loss_accuracy_aggs())
               .where(F.col("run_id").isNotNull()))
    return out.select("run_id", F.col("label_id").cast("int"), "n_rows", "mean_loss", "accuracy")


def run_summary(scored: DataFrame, excluded: DataFrame) -> DataFrame:
    """One row per run with scored rows: counts, mean loss and accuracy."""
    per_run = (with_row_loss(scored).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg("loss").alias("val_loss"),
                    F.avg((F.col("pred_id") == F.col("label_id")).cast("double")).alias("val_accuracy")))
    return (per_run.join(excluded, "run_id", "left")
            .select("run_id", "n_rows", F.coalesce("n_excluded", F.lit(0)).cast("long").alias("n_excluded"),
                    "val_loss", "val_accuracy"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Non-zero cells ``run_id, true_id, pred_id, n``: the one pass over the
    scored rows that the matrix, the metrics and the pairs all share."""
    return (scored.groupBy("run_id", F.col("label_id").alias("true_id"), "pred_id")
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(scored: DataFrame, lists: DataFrame | None = None,
                     counts: DataFrame | None = None) -> DataFrame:
    """Every (true_id, pred_id) cell of every run with scored rows, zeros included.

    ``lists`` are the accepted class lists (``run_id, classes, n_classes``).
    The C x C grid of every accepted run is joined with the counts, and runs
    without a scored row are dropped by a window over their own cells, so
    the scored rows are read once, by the count aggregation.
    """
    counts = confusion_counts(scored) if counts is None else counts
    if lists is None:
        lists = scored.select("run_id", "n_classes").dropDuplicates(["run_id"])
    cells = (lists
             .select("run_id", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)).alias("true_id"),
                     "n_classes")
             .select("run_id", "true_id",
                     F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)).alias("pred_id")))
    joined = cells.join(counts, ["run_id", "true_id", "pred_id"], "left")
    scored_run = F.max(F.col("n").isNotNull().cast("int")).over(Window.partitionBy("run_id"))
    return (joined.withColumn("_scored", scored_run).where(F.col("_scored") == 1)
            .select("run_id", F.col("true_id").cast("int"), F.col("pred_id").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def confusion_wide(confusion: DataFrame, n_classes: int) -> DataFrame:
    """One row per (run, true class) with a column per predicted class.

    The pivot values are given explicitly (0..n_classes-1), so Spark does not
    scan the data to find them.
    """
    return (confusion.groupBy("run_id", "true_id")
            .pivot("pred_id", list(range(n_classes))).agg(F.sum("n"))
            .na.fill(0))


def normalized_confusion(confusion: DataFrame) -> DataFrame:
    """Each cell over max(row total, 1); an empty true class gives zeros."""
    total = F.sum("n").over(Window.partitionBy("run_id", "true_id"))
    return confusion.select("run_id", "true_id", "pred_id",
                            (F.col("n") / F.greatest(total, F.lit(1))).cast("double").alias("share"))


def class_metrics(confusion: DataFrame, lists: DataFrame) -> DataFrame:
    """One-vs-rest precision, recall, F1 and support for every class.

    Each cell feeds its true class (support, tp) and its predicted class
    (predicted) in one aggregation; zero denominators give 0.0.
    """
    roles = F.array(
        F.struct(F.col("true_id").alias("label_id"), F.col("n").alias("support"),
                 F.when(F.col("true_id") == F.col("pred_id"), F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("predicted")),
        F.struct(F.col("pred_id").alias("label_id"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("n").alias("predicted")))
    sums = (confusion.select("run_id", F.inline(roles))
            .groupBy("run_id", "label_id")
            .agg(F.sum("support").alias("support"), F.sum("tp").alias("tp"),
                 F.sum("predicted").alias("predicted")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    names = lists.select("run_id", "classes")
    out = (sums.withColumn("precision", precision.cast("double"))
               .withColumn("recall", recall.cast("double"))
               .withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                         F.col("precision") + F.col("recall")),
                                            F.lit(0.0)).cast("double"))
               .join(names, "run_id"))
    return out.select("run_id", F.col("label_id").cast("int"),
                      F.element_at("classes", F.col("label_id") + 1).alias("class_name"),
                      "precision", "recall", "f1", F.col("support").cast("long"))


def most_confused_pairs(counts: DataFrame, lists: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent off-diagonal cells per run (zero cells never rank)."""
    names = lists.select("run_id", "classes")
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), "true_id", "pred_id")
    ranked = (counts.where((F.col("true_id") != F.col("pred_id")) & (F.col("n") > 0))
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top))
    return (ranked.join(names, "run_id")
            .select("run_id", F.col("rank").cast("int"),
                    F.element_at("classes", F.col("true_id") + 1).alias("true_class"),
                    F.element_at("classes", F.col("pred_id") + 1).alias("pred_class"),
                    "n"))


def top_k_classes(scored: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """The min(k, C) likeliest classes of every scored row, ranked from 1."""
    probs = scored.select("run_id", "drawing_id", S.softmax_from_parts("z").alias("p"))
    top = probs.select("run_id", "drawing_id", F.posexplode(S.top_k_struct(F.col("p"), k)).alias("pos", "e"))
    ranked = top.select("run_id", "drawing_id", (F.col("pos") + 1).cast("int").alias("rank"),
                        F.col("e.label_id").alias("label_id"), (-F.col("e.neg_p")).alias("probability"))
    return with_name(ranked, names, "label_id", "class_name").select(
        "run_id", "drawing_id", "rank", "label_id", "class_name", "probability")


def topk_accuracy(scored: DataFrame, k: int = 5) -> DataFrame:
    rank = S.label_rank(F.col("z"), F.col("label_id"))
    return (scored.withColumn("r", rank)
            .groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg((F.col("r") == 1).cast("double")).alias("top1_accuracy"),
                 F.avg((F.col("r") <= F.least(F.lit(k), F.col("n_classes"))).cast("double"))
                  .alias("top5_accuracy")))


def prediction_preview(scored: DataFrame, names: DataFrame, n: int = 20) -> DataFrame:
    """The first n scored rows of each run by label then drawing.

    The window's row limit is applied per partition before the shuffle, so
    only n rows per run and partition move; names are joined afterwards.
    """
    w = Window.partitionBy("run_id").orderBy("label_id", "drawing_id")
    ranked = (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
              .select("run_id", "rank", "drawing_id", "label_id", "pred_id"))
    named = with_name(with_name(ranked, names, "label_id", "true_class"), names, "pred_id", "predicted_class")
    return named.select("run_id", F.col("rank").cast("int"), "drawing_id", "true_class", "predicted_class",
                        (F.col("pred_id") == F.col("label_id")).alias("correct"))


def misclassified_examples(scored: DataFrame, names: DataFrame, per_class: int = 3) -> DataFrame:
    wrong = (scored.where(F.col("pred_id") != F.col("label_id"))
             .withColumn("confidence", S.confidence_from_parts()))
    w = Window.partitionBy("run_id", "label_id").orderBy(F.desc("confidence"), "drawing_id")
    ranked = (wrong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_class)
              .select("run_id", "label_id", "rank", "drawing_id", "pred_id", "confidence"))
    named = with_name(with_name(ranked, names, "label_id", "true_class"), names, "pred_id", "predicted_class")
    return named.select("run_id", "true_class", F.col("rank").cast("int"), "drawing_id", "predicted_class",
                        "confidence")


def calibration_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    conf = S.confidence_from_parts()
    b = F.least(F.floor(conf * bins), F.lit(bins - 1)).cast("int")
    return (scored.withColumn("confidence", conf).withColumn("bin", b)
            .groupBy("run_id", "bin")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("pred_id") == F.col("label_id")).cast("double")).alias("accuracy")))


def compare_runs_per_class(counts: DataFrame, lists: DataFrame) -> DataFrame:
    """Recall of each class across the runs that scored it, and the best run.

    Built from the confusion counts, so the scored rows are read once.
    """
    per_label = (counts.groupBy("run_id", "true_id")
                 .agg((F.sum(F.when(F.col("true_id") == F.col("pred_id"), F.col("n")).otherwise(0))
                       / F.sum("n")).alias("recall")))
    per_run = (per_label.join(lists.select("run_id", "classes"), "run_id")
               .select("run_id", "recall", F.element_at("classes", F.col("true_id") + 1).alias("class_name")))
    return (per_run.groupBy("class_name")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.avg("recall").alias("mean_recall"),
                 F.min("recall").alias("min_recall"),
                 F.max("recall").alias("max_recall"),
                 F.min(F.struct((-F.col("recall")).alias("neg"), F.col("run_id"))).alias("best"))
            .select("class_name", "n_runs", "mean_recall", "min_recall", "max_recall",
                    F.col("best.run_id").alias("best_run_id")))


def confusion_across_runs(counts: DataFrame, lists: DataFrame) -> DataFrame:
    """Per pair of classes that some scored run trained both: runs, true rows and mistaken rows.

    ``counts`` has one row for each non-zero cell of a run's confusion matrix, so the pairs come from
    class lists and cells, never from scored rows.
    """
    runs = lists.join(counts.select("run_id").distinct(), "run_id", "left_semi")
    true = runs.select("run_id", "classes", F.posexplode("classes").alias("true_id", "true_class"))
    pairs = true.select("run_id", "true_id", "true_class", F.posexplode("classes").alias("pred_id", "predicted_class"))
    totals = counts.groupBy("run_id", "true_id").agg(F.sum("n").alias("n_true"))
    cells = counts.select("run_id", "true_id", "pred_id", "n")
    summed = (pairs.where("true_id != pred_id")
              .join(totals, ["run_id", "true_id"], "left").join(cells, ["run_id", "true_id", "pred_id"], "left")
              .groupBy("true_class", "predicted_class")
              .agg(F.count("*").alias("n_runs"), F.sum(F.coalesce("n_true", F.lit(0))).alias("n_true"),
                   F.sum(F.coalesce("n", F.lit(0))).alias("n_confused")))
    return summed.where("n_true > 0").withColumn("share", F.col("n_confused") / F.col("n_true"))


def hard_drawings(scored: DataFrame, names: DataFrame, drawings: DataFrame) -> DataFrame:
    """Per scored drawing: runs, wrong runs, mean probability of the true class, usual wrong class."""
    true_probability = F.exp(-F.col("loss"))
    rows = with_row_loss(scored).select("run_id", "drawing_id", "label_id", "pred_id", true_probability.alias("p"))
    wrong = rows.where("pred_id != label_id").withColumn("label_id", F.col("pred_id").cast("int"))
    usual = (wrong.join(names, ["run_id", "label_id"]).groupBy("drawing_id", "class_name").agg(F.count("*").alias("n"))
             .groupBy("drawing_id").agg(F.min(F.struct(-F.col("n"), "class_name"))["class_name"].alias("wrong_class")))
    per = rows.groupBy("drawing_id").agg(
        F.count("*").alias("n_runs"), F.count_if(F.col("pred_id") != F.col("label_id")).alias("n_wrong"),
        F.avg("p").alias("mean_true_probability"))
    classes = drawings.select("drawing_id", "class_name").distinct()
    return per.join(usual, "drawing_id", "left").join(classes, "drawing_id", "left").select(
        "drawing_id", "class_name", "n_runs", "n_wrong", "mean_true_probability", "wrong_class")


def map_label_names(runs: DataFrame, val_logits: DataFrame) -> DataFrame:
    """Decode each validation row's label id into its run's class name.

    Rows of accepted runs are joined with the label dictionary; a label id
    outside the run's list finds no name and raises an error instead of
    giving a null.
    """
    pairs = (val_logits.select("run_id", "drawing_id", "label_id").dropDuplicates(["run_id", "drawing_id"])
             .join(accepted_class_lists(runs).select("run_id"), "run_id", "left_semi"))
    named = with_name(pairs, label_dictionary(runs), "label_id", "class_name")
    checked = F.when(F.col("class_name").isNotNull(), F.col("class_name")).otherwise(
        F.raise_error(F.concat(F.lit("label_id out of range for run "), F.col("run_id"),
                               F.lit(": "), F.coalesce(F.col("label_id").cast("string"), F.lit("null")))))
    return named.select("run_id", "drawing_id", "label_id", checked.alias("class_name"))
