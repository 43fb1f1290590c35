"""Models learned from the posting table with Spark MLlib.

All training runs as distributed MLlib jobs (feature statistics and gradient
sums are tree-aggregated across executors); only model coefficients reach the
driver.  The supervised jobs first score a model on a random held-out share of
the rows, then fit the one they use on all of them.  Words and categories are
hashed into a fixed number of features, so no vocabulary grows with the data
and no rare value is left out.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import normalize_title
from hirelake.operators.analytics import experience_years, midpoint, title_key
from hirelake.operators.skills import skills
from hirelake.plans.session import checkpoint_root

# Job families, named by the title noun that marks them.
FAMILIES = ["ENGINEER", "DEVELOPER", "ARCHITECT", "SCIENTIST", "ANALYST", "MANAGER", "DIRECTOR",
            "DESIGNER", "ADMINISTRATOR", "COORDINATOR", "SPECIALIST", "ASSOCIATE"]


def salary_features(postings: DataFrame) -> DataFrame:
    """Model inputs: normalised title, degree phrase, years asked for and the
    skills named in the requirements."""
    return postings.select(
        "*",
        title_key().alias("_title"),
        F.nullif(F.lower(F.col("education_length")), F.lit("")).alias("_degree"),
        F.coalesce(experience_years().cast("double"), F.lit(0.0)).alias("_years"),
        experience_years().isNull().cast("double").alias("_years_missing"),
        F.coalesce(skills(F.col("req")), F.array().cast("array<string>")).alias("_skills"),
        midpoint().alias("_midpoint"),
    )


def salary_prediction(postings: DataFrame, holdout: float = 0.2, seed: int = 7,
                      features: int = 2048) -> tuple[DataFrame, float, float]:
    """Fit a regularised linear model of the salary midpoint and fill in the
    postings that state none.

    Features are built once and checkpointed to the shared checkpoint folder;
    titles, degrees and skills share ``features`` hashed columns, few enough to
    solve the model in one pass.  A model of a random ``1 - holdout`` share of
    the postings with a salary is scored on the rest; the one that fills in
    salaries is fitted on all of them.  Returns ``(rows, rmse, baseline_rmse)``:
    every posting with ``midpoint`` (stated or predicted) and ``predicted``
    (true when filled in), plus the held-out RMSE of the model and of always
    guessing the training mean.
    """
    checkpoint_root(postings.sparkSession)
    data = salary_features(postings).withColumn("_facts", F.concat(
        F.array_compact(F.array(F.concat(F.lit("title "), "_title"), F.concat(F.lit("degree "), "_degree"))),
        F.transform("_skills", lambda s: F.concat(F.lit("skill "), s))))
    featurize = Pipeline(stages=[
        HashingTF(inputCol="_facts", outputCol="_hashed", numFeatures=features, binary=True),
        VectorAssembler(inputCols=["_hashed", "_years", "_years_missing"], outputCol="_features"),
    ]).fit(data)
    vectors = featurize.transform(data).select(*postings.columns, "_features", "_midpoint").checkpoint()
    labelled = vectors.where(F.col("_midpoint").isNotNull())
    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    regression = LinearRegression(featuresCol="_features", labelCol="_midpoint", predictionCol="_predicted",
                                  regParam=0.1, elasticNetParam=0.0, maxIter=50)
    rmse = RegressionEvaluator(labelCol="_midpoint", predictionCol="_predicted",
                               metricName="rmse").evaluate(regression.fit(train).transform(test))
    mean = train.agg(F.avg("_midpoint")).first()[0]
    baseline = test.select(F.sqrt(F.avg((F.col("_midpoint") - F.lit(mean)) ** 2))).first()[0]
    filled = regression.fit(labelled).transform(vectors).select(
        *postings.columns,
        F.coalesce(F.col("_midpoint"), F.col("_predicted")).alias("midpoint"),
        F.col("_midpoint").isNull().alias("predicted"))
    return filled, rmse, baseline


def cross_fitted_salaries(postings: DataFrame, key: str = "posting_id", folds: int = 5, features: int = 2048) -> DataFrame:
    """Predict the salary midpoint of every posting that states one, by a model
    that has not seen it: ``key``, ``fold``, ``midpoint`` and ``predicted``.

    The fold is the key modulo ``folds``; each is predicted by a linear model
    fitted on all rows of the others.  Titles, their words, degrees and skills
    share hashed columns, so a value that the fit never saw adds nothing and a
    missing one leaves the rest.  Features don't depend on salaries.  A fold
    without any other rows to learn from is predicted as 0.
    """
    checkpoint_root(postings.sparkSession)
    data = salary_features(postings).where(F.col("_midpoint").isNotNull())
    words = F.array_distinct(F.split("_title", " "))
    data = data.select(F.col(key).alias("_key"), F.pmod(key, F.lit(folds)).cast("int").alias("_fold"), "_midpoint", "_years",
                       "_years_missing", F.concat(
                           F.array_compact(F.array(F.concat(F.lit("title "), "_title"), F.concat(F.lit("degree "), "_degree"))),
                           F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.concat(F.lit("word "), w)),
                           F.transform("_skills", lambda s: F.concat(F.lit("skill "), s))).alias("_facts"))
    featurize = Pipeline(stages=[
        HashingTF(inputCol="_facts", outputCol="_hashed", numFeatures=features, binary=True),
        VectorAssembler(inputCols=["_hashed", "_years", "_years_missing"], outputCol="_features"),
    ]).fit(data)
    vectors = featurize.transform(data).select("_key", "_fold", "_midpoint", "_features").checkpoint()
    regression = LinearRegression(featuresCol="_features", labelCol="_midpoint", predictionCol="_predicted", regParam=0.1)
    predicted = _cross_fit(vectors, lambda seen, unseen: regression.fit(seen).transform(unseen), F.lit(0.0))
    return predicted.select(F.col("_key").alias(key), F.col("_fold").alias("fold"), F.col("_midpoint").alias("midpoint"),
                            F.col("_predicted").alias("predicted"))


def _cross_fit(rows: DataFrame, predict: Callable[[DataFrame, DataFrame], DataFrame], default: Column) -> DataFrame:
    """``rows`` with ``_predicted`` for each ``_fold``, learned from all rows of
    the others; ``default`` where there are none."""
    present = sorted(r["_fold"] for r in rows.select("_fold").distinct().collect())
    if len(present) < 2:
        return rows.withColumn("_predicted", default)
    parts = [predict(rows.where(F.col("_fold") != fold), rows.where(F.col("_fold") == fold)) for fold in present]
    return functools.reduce(DataFrame.unionByName, [p.select(*rows.columns, "_predicted") for p in parts])


def prediction_errors(rows: DataFrame) -> DataFrame:
    """Mean absolute error of ``predicted`` per ``fold`` and, where ``fold`` is
    missing, over all rows."""
    return rows.rollup("fold").agg(F.count(F.lit(1)).alias("postings"),
                                   F.avg(F.abs(F.col("predicted") - F.col("midpoint"))).alias("mean_absolute_error"))


# Job families by the word that ends in a title; the last one in it counts.
TITLE_FAMILIES = ["engineer", "manager", "analyst", "developer", "architect", "designer", "scientist", "administrator",
                  "coordinator"]


def cross_fitted_families(postings: DataFrame, key: str = "posting_id", folds: int = 5, features: int = 1 << 16) -> DataFrame:
    """Predict the job family of every posting whose title names one, by a model
    that has not seen it: ``key``, ``fold``, ``family`` and ``predicted``.

    The fold is the key modulo ``folds``; each is predicted by naive Bayes over
    the words of duties and requirements, fitted on all rows of the others.  A
    posting without either gets the most common family there.
    """
    checkpoint_root(postings.sparkSession)
    # The greedy start leaves the last family for the group.
    family = F.regexp_extract(F.lower("position"), f"(?s).*({'|'.join(TITLE_FAMILIES)})", 1)
    text = F.concat_ws("\n", "duties", "req")
    data = postings.select(F.col(key).alias("_key"), F.pmod(key, F.lit(folds)).cast("int").alias("_fold"),
                           family.alias("_family"), text.alias("_text")).where("_family != ''")
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features)]).fit(data)
    vectors = featurize.transform(data).select("_key", "_fold", "_family", "_features").checkpoint()
    # Little smoothing: rare words must not weigh more in families with few postings.
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_number", smoothing=0.01)

    def predict(seen: DataFrame, unseen: DataFrame) -> DataFrame:
        names = StringIndexer(inputCol="_family", outputCol="_label").fit(seen)
        found = bayes.fit(names.transform(seen)).transform(unseen)
        return found.withColumn("_predicted", F.get(F.array(*map(F.lit, names.labels)), F.col("_number").cast("int")))

    return _cross_fit(vectors, predict, F.lit(TITLE_FAMILIES[0])).select(
        F.col("_key").alias(key), F.col("_fold").alias("fold"), F.col("_family").alias("family"), F.col("_predicted").alias("predicted"))


def family_accuracy(rows: DataFrame) -> DataFrame:
    """Share of right predictions per ``family`` and, where ``family`` is missing, over all rows."""
    return rows.rollup("family").agg(F.count(F.lit(1)).alias("postings"),
                                     F.avg((F.col("predicted") == F.col("family")).cast("int")).alias("accuracy"))


def job_family(position_col: str = "position"):
    """The family noun in a normalised title, when exactly one family occurs."""
    key = title_key(position_col)
    found = F.filter(F.array(*[F.lit(f) for f in FAMILIES]), lambda f: F.coalesce(key, F.lit("")).contains(f))
    return F.when(F.size(found) == 1, found[0])


def position_family_classifier(postings: DataFrame, holdout: float = 0.2, seed: int = 7,
                               features: int = 1 << 16) -> tuple[DataFrame, float]:
    """Learn job families from duties and requirements text.

    Postings whose title names exactly one family are the labelled set.
    Their text is tokenised into hashed term counts once, checkpointed to the
    shared checkpoint folder, and a multinomial naive Bayes model (one
    aggregation pass over the labelled rows) is fitted on a random share of
    them and scored on the rest.  One fitted on all of them assigns a family to
    postings whose title is missing or names no single family.  Returns
    ``(rows, heldout_accuracy)`` where ``rows`` holds the unclear postings
    with ``family`` and ``confidence``.
    """
    checkpoint_root(postings.sparkSession)
    text = F.concat_ws("\n", F.coalesce(F.col("duties"), F.lit("")), F.coalesce(F.col("req"), F.lit("")))
    data = postings.select("*", text.alias("_text"), job_family().alias("_family"))
    featurize = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^\\p{L}\\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features),
    ]).fit(data)
    vectors = featurize.transform(data).drop("_text", "_tokens", "_words").checkpoint()
    labelled = vectors.where(F.col("_family").isNotNull())
    indexer = StringIndexer(inputCol="_family", outputCol="_label").fit(labelled)
    labelled = indexer.transform(labelled)
    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                       probabilityCol="_prob", modelType="multinomial", smoothing=1.0)
    accuracy = MulticlassClassificationEvaluator(labelCol="_label", predictionCol="_pred",
                                                 metricName="accuracy").evaluate(bayes.fit(train).transform(test))
    names = F.array(*[F.lit(x) for x in indexer.labels])
    unclear = bayes.fit(labelled).transform(vectors.where(F.col("_family").isNull()))
    rows = unclear.select(*postings.columns,
                          F.element_at(names, F.col("_pred").cast("int") + 1).alias("family"),
                          F.array_max(vector_to_array("_prob")).alias("confidence"))
    return rows, accuracy


#: More words or traits than any table has: every one gets its own column.
_ALL_WORDS = 1 << 30
#: Up to so many columns a linear model is solved in one pass over the rows.
_ONE_PASS_COLUMNS = 4096


def pay_effects(postings: DataFrame, hourly_below: float = 1000.0, hours: int = 2080) -> DataFrame:
    """What each title, skill, degree and length of experience adds to pay when
    everything else is equal: ``kind``, ``trait``, ``postings`` and ``pay_ratio``
    (1.07 means 7% more pay).

    The logarithm of the yearly salary midpoint is a base plus the effects of a
    posting's traits.  Both minimise the squared errors over all postings plus
    the squared effects, which draws rare traits towards no effect.  The model
    holds one number per distinct trait; rows stay with the executors.
    """
    spark = postings.sparkSession
    checkpoint_root(spark)
    pay = F.when(midpoint() < hourly_below, midpoint() * hours).otherwise(midpoint())
    single = [F.array_compact(F.array(F.concat(F.lit(f"{kind}:"), normalize_title(F.col(kind)))))
              for kind in ("position", "experience_length", "education_length")]
    named = F.transform(F.coalesce(skills(F.col("req")), F.array().cast("array<string>")), lambda s: F.concat(F.lit("skill:"), s))
    rows = (postings.select(pay.alias("pay"), F.concat(*single, named).alias("traits"))
            .where((F.col("pay") > 0) & (F.col("pay") < float("inf"))).select(F.log("pay").alias("pay"), "traits").checkpoint())
    counts = rows.select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count(F.lit(1)).alias("postings"))
    effects = []
    if not counts.isEmpty():
        columns = CountVectorizer(inputCol="traits", outputCol="features", vocabSize=_ALL_WORDS, binary=True).fit(rows)
        one_pass = len(columns.vocabulary) <= _ONE_PASS_COLUMNS
        # The penalty is relative to the label's deviation, so labels get a deviation of 1.
        n, deviation = rows.agg(F.count(F.lit(1)), (F.stddev_pop if one_pass else F.stddev_samp)("pay")).first()
        deviation = deviation or 1.0
        model = LinearRegression(labelCol="scaled", regParam=1 / n, standardization=False, tol=1e-12, maxIter=1000,
                                 solver="normal" if one_pass else "l-bfgs").fit(
            columns.transform(rows).withColumn("scaled", F.col("pay") / deviation))
        effects = [(trait, float(effect) * deviation) for trait, effect in zip(columns.vocabulary, model.coefficients, strict=True)]
    found = counts.join(spark.createDataFrame(effects, "trait string, effect double"), "trait")
    return found.select(F.substring_index("trait", ":", 1).alias("kind"), F.regexp_replace("trait", "^[a-z_]+:", "").alias("trait"),
                        "postings", F.exp("effect").alias("pay_ratio"))
