"""A low-score review classifier on review text, trained with Spark ML.

Title and comment are tokenized into lower-case letter runs, hashed into a
fixed-size term-frequency vector, weighted by IDF and fed to a logistic
regression. Hashing keeps the feature space fixed whatever the vocabulary, so
training is one distributed pass per optimizer iteration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def review_text(title: str = "review_comment_title", message: str = "review_comment_message"):
    return F.concat_ws(" ", F.coalesce(F.col(title), F.lit("")), F.coalesce(F.col(message), F.lit("")))


def build_pipeline(features: int = 1 << 15) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=features),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])


def train(rows: DataFrame, model_path: str) -> PipelineModel:
    """Fit on rows with ``text`` and a 0/1 ``label``, save the model and return it as loaded.

    A freshly fitted model holds its training summary, and with it the session,
    which can't be sent to executors once the session has observed a write.
    """
    build_pipeline().fit(rows).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p_low``, the predicted probability of the positive label."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("probability")[1].alias("p_low"))


def roc_auc(scored: DataFrame, label: str = "label", prob: str = "p_low") -> float:
    """Area under the ROC curve by the rank-sum statistic (tied scores share a rank).

    Rows are folded per distinct score, ranked with a distributed prefix sum,
    and reduced to four numbers; no per-row data reaches the driver.
    """
    from quayside.operators.ranking import global_running_total

    counts = scored.groupBy(F.col(prob).alias("score")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(F.col(label)).cast("bigint").alias("pos")
    )
    ranked = global_running_total(counts, [F.col("score").asc()], "n")
    avg_rank = F.col("running") - F.col("n") + (F.col("n") + 1) / 2.0
    t = ranked.agg(
        F.sum(avg_rank * F.col("pos")).alias("rank_sum"),
        F.sum("pos").alias("pos"),
        F.sum(F.col("n") - F.col("pos")).alias("neg"),
    ).first()
    if not t["pos"] or not t["neg"]:
        return float("nan")
    return (t["rank_sum"] - t["pos"] * (t["pos"] + 1) / 2.0) / (t["pos"] * t["neg"])
