"""Classify hostile tweets, distinguishing those that attack someone from those that only discuss violence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import UNICODE_WORD


def labelled_texts(
    tweets: DataFrame, labels: DataFrame, test_every: int = 5
) -> DataFrame:
    """Deduplicate tweets by id and return their ``text``, ``hostile`` label (if any) and ``split``.

    The split is ``train``, ``test`` or ``unlabeled``. Train/test assignment depends only on the id, so it is stable
    as labels are added.
    """
    texts = tweets.groupBy("id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    split = (
        F.when(F.isnull("hostile"), "unlabeled")
        .when(F.col("id") % test_every == 0, "test")
        .otherwise("train")
    )
    return texts.join(
        labels.withColumnRenamed("tweet_id", "id"), "id", "left"
    ).withColumn("split", split)


def train(
    examples: DataFrame,
    path: str,
    num_features: int = 2**17,
    penalty: float = 5.0,
    max_iterations: int = 25,
) -> PipelineModel:
    """Fit a binary bag-of-words logistic regression on the ``train`` split and save it to the new directory ``path``.

    Feature hashing keeps the model size independent of the vocabulary size. ``penalty`` is relative to the summed
    loss rather than the mean loss, so regularization weakens as the number of labels grows.
    """
    # Laplace-smooth the base rate with one empty example per class, so the intercept is finite if a class has no labels.
    smoothing = examples.sparkSession.range(0, 2, 1, 1).select(F.lit(""), "id")
    training = (
        examples.where(F.col("split") == "train")
        .select("text", "hostile")
        .union(smoothing)
    )
    num_rows = training.count()
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=UNICODE_WORD, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            labelCol="hostile",
            regParam=penalty / num_rows,
            standardization=False,
            maxIter=max_iterations,
        ),
    ]
    Pipeline(stages=stages).fit(training).save(path)
    # The fitted model references its session, which cannot always be serialized for tasks; the reloaded one does not.
    return PipelineModel.load(path)


def score(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add ``score``, the estimated probability that ``text`` is hostile. Also supports streaming DataFrames."""
    scored = model.transform(
        posts.select(
            F.struct("*").alias("post"), F.coalesce("text", F.lit("")).alias("text")
        )
    )
    return scored.select(
        "post.*", vector_to_array(F.col("probability"))[1].alias("score")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of ``test`` metrics: count, ROC AUC, and accuracy, precision and recall at a threshold of 0.5."""
    test = scored.where(F.col("split") == "test")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="hostile"
    )
    auc = None if test.isEmpty() else evaluator.evaluate(test)
    is_hostile = F.col("hostile") == 1
    is_flagged = F.col("score") >= 0.5
    true_positives = F.count_if(is_hostile & is_flagged)
    return test.agg(
        F.count("*").alias("tweets"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((is_hostile == is_flagged).cast("int")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_hostile)).alias("recall"),
    )
