"""Exact evaluation metrics of scores against binary labels, as distributed jobs.

Scores are first reduced to counts of positives and negatives per (group,
distinct score).  Curves and areas then need running counts over scores in
order; they come from ``running_totals``, which range-partitions the
distinct scores, so millions of distinct scores never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.ordered import fitted_row, running_totals

ALL = "ALL"


def usable_scores(scores: DataFrame, label: str = "label", score: str = "score", dedupe: bool = True) -> DataFrame:
    """Scored rows with a label and a score; with ``dedupe`` a repeated row counts once."""
    rows = scores.dropDuplicates() if dedupe else scores
    return rows.where(F.col(label).isNotNull() & F.col(score).isNotNull())


def score_counts(scores: DataFrame, label: str = "label", score: str = "score",
                 by: str | None = None, with_all: bool = True) -> DataFrame:
    """Positives and negatives per (group, distinct score).

    With ``by``, each row counts for its group (NULL groups are skipped) and,
    if ``with_all``, also for the group 'ALL'; without ``by`` every row is in 'ALL'.
    """
    y = F.col(label).cast("int")
    base = scores.select(F.col(score).cast("double").alias("score"), y.alias("y"),
                         (F.col(by).cast("string") if by else F.lit(None).cast("string")).alias("_g"))
    groups = []
    if with_all or not by:
        groups.append(F.lit(ALL))
    if by:
        groups.append(F.col("_g"))
    exploded = base.select("score", "y", F.explode(F.array(*groups)).alias("group")).where(F.col("group").isNotNull())
    return exploded.groupBy("group", "score").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))


def _desc_running(counts: DataFrame) -> DataFrame:
    """Add cum_pos and cum_neg: rows with score >= this score, per group."""
    return running_totals(counts, [F.desc("score")], sums=["pos", "neg"], by=["group"], rank_name="_k")


def roc_auc_by_group(scores: DataFrame, label: str = "label", score: str = "score",
                     by: str | None = "specialty", dedupe: bool = True, with_all: bool = True) -> DataFrame:
    """Exact ROC AUC (ties count one half) for 'ALL' (unless ``with_all`` is off) and for each non-NULL ``by`` value.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2) / (P * N),
    NULL when a group lacks a class.  ``dedupe=False`` skips the removal of
    repeated rows for input that is already distinct.
    """
    counts = score_counts(usable_scores(scores, label, score, dedupe), label, score, by, with_all)
    run = running_totals(counts, [F.asc("score")], sums=["neg"], by=["group"], rank_name="_k")
    below = F.col("cum_neg") - F.col("neg")
    per = run.groupBy("group").agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("_n_neg"),
        F.sum(F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))).alias("_u"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("_n_neg")))
    return per.select("group", "n", "n_pos", auc.alias("auc"))


def average_precision(scores: DataFrame, label: str = "label", score: str = "score",
                      dedupe: bool = True) -> DataFrame:
    """Average precision: sum over descending thresholds of recall increase times precision."""
    counts = score_counts(usable_scores(scores, label, score, dedupe), label, score)
    run = _desc_running(counts)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = run.agg(
        F.coalesce(F.sum(F.col("pos") + F.col("neg")), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.sum(F.col("pos") * precision).alias("_s"),
    )
    return agg.select(
        "n", "n_pos",
        F.when(F.col("n") > 0, F.col("n_pos") / F.col("n")).alias("prevalence"),
        F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).alias("average_precision"),
    )


def _class_totals(counts: DataFrame):
    return fitted_row(counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"),
                                 F.coalesce(F.sum("neg"), F.lit(0)).alias("n")))


def roc_curve(scores: DataFrame, label: str = "label", score: str = "score",
              dedupe: bool = True) -> DataFrame:
    """False and true positive rates at every distinct score (score >= threshold), plus the origin."""
    counts = score_counts(usable_scores(scores, label, score, dedupe), label, score)
    tot = _class_totals(counts)
    p, n = tot["p"], tot["n"]
    run = _desc_running(counts)
    tpr = F.col("cum_pos") / F.lit(p) if p else F.lit(None).cast("double")
    fpr = F.col("cum_neg") / F.lit(n) if n else F.lit(None).cast("double")
    origin = counts.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(run.select(F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr")))


def pr_curve(scores: DataFrame, label: str = "label", score: str = "score",
             dedupe: bool = True) -> DataFrame:
    """Precision and recall at every distinct score, with the prevalence as baseline."""
    counts = score_counts(usable_scores(scores, label, score, dedupe), label, score)
    tot = _class_totals(counts)
    p, n = tot["p"], tot["n"]
    run = _desc_running(counts)
    sel = F.col("cum_pos") + F.col("cum_neg")
    recall = F.col("cum_pos") / F.lit(p) if p else F.lit(None).cast("double")
    prevalence = F.lit(p / (p + n)) if (p + n) else F.lit(None).cast("double")
    return run.select(F.col("score").alias("threshold"), sel.cast("long").alias("n_selected"),
                      (F.col("cum_pos") / sel).alias("precision"), recall.alias("recall"),
                      prevalence.alias("prevalence"))


def classification_report(scores: DataFrame, label: str = "label", score: str = "score",
                          threshold: float = 0.5, dedupe: bool = True) -> DataFrame:
    """Per-class precision, recall, F1 and support at ``threshold``, accuracy, macro and weighted means.

    Undefined ratios are 0.  The confusion counts are appended as rows
    'cm_<label>_<prediction>' with the count as support.
    """
    rows = usable_scores(scores, label, score, dedupe)
    y = F.col(label).cast("int")
    pred = (F.col(score) >= threshold).cast("int")
    cm = rows.agg(*[F.count_if((y == a) & (pred == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    c = {k: F.col(k) for k in ("c00", "c01", "c10", "c11")}
    stats = {}
    for k, tp, fp, fn in ((0, c["c00"], c["c10"], c["c01"]), (1, c["c11"], c["c01"], c["c10"])):
        prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        stats[k] = (prec, rec, f1, (tp + fn).cast("long"))
    n = c["c00"] + c["c01"] + c["c10"] + c["c11"]
    acc = ratio(c["c00"] + c["c11"], n)
    s0, s1 = stats[0][3], stats[1][3]

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("long").alias("support"))

    null = F.lit(None).cast("double")
    out = [row("0", *stats[0]), row("1", *stats[1]), row("accuracy", null, null, acc, n)]
    out.append(row("macro avg", *[(stats[0][i] + stats[1][i]) / 2 for i in range(3)], n))
    out.append(row("weighted avg", *[ratio(stats[0][i] * s0 + stats[1][i] * s1, n) for i in range(3)], n))
    out += [row(f"cm_{a}_{b}", null, null, null, c[f"c{a}{b}"]) for a in (0, 1) for b in (0, 1)]
    return cm.select(F.inline(F.array(*out)))


def majority_baseline(scores: DataFrame, label: str = "label", score: str = "score",
                      dedupe: bool = True) -> DataFrame:
    """Always predict the most frequent class (1 on a tie): its accuracy (NULL without rows), AUC 0.5 and n."""
    rows = usable_scores(scores, label, score, dedupe)
    y = F.col(label).cast("int")
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(y == 1).alias("_p"))
    maj = F.when(F.col("_p") * 2 >= F.col("n"), F.lit(1)).otherwise(F.lit(0))
    acc = F.try_divide(F.when(maj == 1, F.col("_p")).otherwise(F.col("n") - F.col("_p")), F.col("n"))
    return agg.select(maj.cast("int").alias("majority_class"), acc.alias("accuracy"),
                      F.lit(0.5).alias("auc"), "n")


def largest_groups(rows: DataFrame, group: str, k: int = 6) -> DataFrame:
    """The ``k`` non-NULL groups with most rows, ties by group ascending (at most k rows)."""
    return (rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
            .orderBy(F.desc("_rows"), F.asc(group)).limit(k).select(group))


def group_fairness(rows: DataFrame, group: str, label: str, score: str, k: int = 6,
                   min_n: int = 50) -> DataFrame:
    """Per group among the ``k`` largest with ``n >= min_n`` and both classes: n, retention and AUC."""
    top = largest_groups(rows, group, k)
    # the top list holds at most k rows
    kept = rows.join(F.broadcast(top), on=group, how="left_semi")
    auc = roc_auc_by_group(kept.select(F.col(label).alias("label"), F.col(score).alias("score"),
                                       F.col(group).alias("_grp")), by="_grp", dedupe=False)
    auc = auc.where(F.col("group") != ALL)
    out = auc.where((F.col("n") >= min_n) & (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n")))
    return out.select(F.col("group").alias("specialty"), "n",
                      (F.col("n_pos") / F.col("n")).alias("retention"), "auc")


def fairness_by_specialty(scores: DataFrame, k: int = 6, min_n: int = 50, label: str = "label",
                          score: str = "score", group: str = "specialty", dedupe: bool = True) -> DataFrame:
    """Size, retention and AUC of the largest specialties that are big enough and hold both classes."""
    return group_fairness(usable_scores(scores, label, score, dedupe), group, label, score, k, min_n)


def flag_low_confidence(scores: DataFrame, min_auc: float = 0.70, k: int = 6, min_n: int = 50,
                        label: str = "label", score: str = "score", group: str = "specialty",
                        id_col: str = "profile_id", dedupe: bool = True) -> DataFrame:
    """Mark each scored row whose specialty is a reported group with AUC below ``min_auc``.

    True below the bar, false at or above it, NULL when the specialty is not
    reported.  The report has at most ``k`` rows, so it is broadcast.
    """
    rows = usable_scores(scores, label, score, dedupe)
    report = fairness_by_specialty(scores, k, min_n, label, score, group, dedupe).select(
        F.col("specialty").alias("_g"), (F.col("auc") < min_auc).alias("low_confidence"))
    joined = rows.join(F.broadcast(report), rows[group] == report["_g"], "left")
    return joined.select(id_col, group, score, "low_confidence")
