"""Learned estimates: box-office gross, and genres from plot keywords.

Both models train and score on Spark over the distinct movie rows. The gross
model is a Spark ML linear regression on the log scale. The genre model is
a naive Bayes classifier per genre whose counts are plain grouped
aggregations with keyword selection by a significance test. Its tables stay
distributed, however many genres and keywords there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.splitting import genre_tokens
from marquee.operators.relational import dedup_rows, join_hot_keys
from marquee.session import saved


def holdout_flag(key: Column, test_fraction: float, seed: int) -> Column:
    """True for the rows held out for testing: a stable hash of ``key``."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(test_fraction * 10_000))


# Gross.

GROSS_FEATURES = ["log_budget", "has_budget", "log_votes", "has_votes", "year", "has_year", "genre_vec"]

# Genre tokens are hashed to this many slots, so the model's size is fixed and
# no rare token is left out.
GENRE_SLOTS = 1 << 12


def gross_features(movies: DataFrame) -> DataFrame:
    """Distinct movie rows with the regression's inputs and log-scale label."""
    rows = dedup_rows(movies)

    def nonneg(c: str) -> Column:
        return F.when(F.col(c) >= 0, F.col(c))

    return rows.select(
        "movie_imdb_link",
        "movie_title",
        "title_year",
        "gross",
        F.coalesce(F.log1p(nonneg("budget")), F.lit(0.0)).alias("log_budget"),
        F.col("budget").isNotNull().cast("double").alias("has_budget"),
        F.coalesce(F.log1p(nonneg("num_voted_users")), F.lit(0.0)).alias("log_votes"),
        F.col("num_voted_users").isNotNull().cast("double").alias("has_votes"),
        F.coalesce(F.col("title_year").cast("double"), F.lit(0.0)).alias("year"),
        F.col("title_year").isNotNull().cast("double").alias("has_year"),
        F.coalesce(
            F.array_distinct(F.filter(genre_tokens("genres"), lambda t: t != F.lit(""))),
            F.array().cast("array<string>"),
        ).alias("genre_list"),
        F.when(F.col("gross") >= 0, F.log1p("gross")).alias("label"),
    )


def fit_gross_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit log(1 + gross) on budget, votes, year and genres (rows with gross)."""
    estimator = Pipeline(
        stages=[
            HashingTF(inputCol="genre_list", outputCol="genre_vec", binary=True, numFeatures=GENRE_SLOTS),
            VectorAssembler(inputCols=GROSS_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="l-bfgs"),
        ]
    )
    return estimator.fit(features.where(F.col("label").isNotNull()))


def gross_estimate_model(movies: DataFrame) -> DataFrame:
    """Every distinct movie row with its estimated gross and the gross filled
    in where it is missing."""
    features = gross_features(movies)
    model = fit_gross_model(features)
    scored = model.transform(features)
    estimate = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scored.select(
        "movie_imdb_link",
        "movie_title",
        "title_year",
        "gross",
        estimate.alias("gross_estimate"),
        F.coalesce(F.col("gross"), F.round(estimate).cast("bigint")).alias("gross_filled"),
    )


def evaluate_gross_model(movies: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out R^2 and RMSE on the log scale, beside the mean-only baseline."""
    features = gross_features(movies).where(F.col("label").isNotNull())
    held = holdout_flag(F.col("movie_imdb_link"), test_fraction, seed)
    train, test = features.where(~held), features.where(held)
    scored = fit_gross_model(train).transform(test)
    mean = train.select(F.avg("label")).scalar()
    return scored.select(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("label") - mean, 2))).alias("baseline_rmse"),
        (F.lit(1.0) - F.sum(F.pow(F.col("label") - F.col("prediction"), 2)) / F.sum(F.pow(F.col("label") - mean, 2))).alias(
            "r2"
        ),
    )


# Genres from plot keywords.

SMOOTHING = 1.0


def keyword_set(col: str = "plot_keywords") -> Column:
    """Distinct non-empty keywords of a pipe-separated keyword list."""
    return F.array_distinct(F.filter(F.split(F.col(col), r"\|", -1), lambda t: t != F.lit("")))


def genre_set(col: str = "genres") -> Column:
    """Distinct non-empty genre tokens of a genre list."""
    return F.array_distinct(F.filter(genre_tokens(col), lambda t: t != F.lit("")))


# Keyword evidence is kept only for keyword-genre pairs whose co-occurrence
# departs from independence by at least this many standard deviations.
MIN_Z = 3.0


@dataclass
class GenreModel:
    """Per-genre naive Bayes over keyword presence, with keyword selection.

    For genre g with N_g of N training rows, a keyword k seen in n_k rows,
    n_kg of them with g, adds log P(k|g) - log P(k|not g) to g's log odds,
    but only when n_kg is at least ``MIN_Z`` standard deviations from its
    count under independence (n_k N_g / N). Other keywords add nothing, so
    with no informative keyword a row gets its genres' prior odds.

    ``priors`` holds g and its prior log odds; ``weights`` the selected pairs
    k, g with their weight and g's prior.
    """

    priors: DataFrame
    weights: DataFrame

    def usual(self) -> Column:
        """The genres that more than half of the rows have. They are fewer than
        twice the genres of an average row."""
        return self.priors.where("prior > 0").agg(F.collect_list("g")).scalar()


def fit_genre_model(docs: DataFrame) -> GenreModel:
    """Train on rows with ``keywords`` and ``labels`` array columns."""
    a = SMOOTHING
    n_docs = F.lit(float(docs.count()))
    n_g = F.col("n_g").cast("double")
    priors = (
        docs.select(F.explode("labels").alias("g")).groupBy("g").agg(F.count(F.lit(1)).alias("n_g"))
        .withColumn("prior", F.log((n_g + a) / (n_docs - n_g + a)))
    )
    kw_rows = docs.select(F.explode("keywords").alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n_k"))
    pairs = (
        docs.select(F.explode("keywords").alias("k"), "labels")
        .select("k", F.explode("labels").alias("g"))
        .groupBy("k", "g")
        .agg(F.count(F.lit(1)).alias("n_kg"))
    )
    share = n_g / n_docs
    spread = F.sqrt(F.col("n_k") * share * (F.lit(1.0) - share))
    z = F.try_divide(F.col("n_kg") - F.col("n_k") * share, spread)
    weight = F.log((F.col("n_kg") + a) / (n_g + 2 * a)) - F.log((F.col("n_k") - F.col("n_kg") + a) / (n_docs - n_g + 2 * a))
    # A common genre meets most keywords, so its pairs are spread.
    counted = join_hot_keys(pairs.join(kw_rows, "k"), priors, ["g"], ["k"])
    weights = counted.where(F.abs(F.coalesce(z, F.lit(0.0))) >= F.lit(MIN_Z)).select("k", "g", weight.alias("weight"), "prior")
    return GenreModel(priors.select("g", "prior"), weights)


def predict_genres(model: GenreModel, docs: DataFrame, key: str) -> DataFrame:
    """``key`` and ``predicted_genres`` (genres with log odds above 0, sorted)
    of each of the ``docs``, whose keys are distinct."""
    odds = (
        join_hot_keys(docs.select(key, F.explode("keywords").alias("k")), model.weights, ["k"], [key])
        .groupBy(key, "g")
        .agg((F.sum("weight") + F.max("prior")).alias("odds"))
    )
    decided = odds.groupBy(key).agg(
        F.collect_list(F.when(F.col("odds") > 0, F.col("g"))).alias("likely"),
        F.collect_list(F.when(F.col("odds") <= 0, F.col("g"))).alias("unlikely"),
    )
    none = F.array().cast("array<string>")
    scored = docs.select(key).join(decided, key, "left").withColumn("usual", model.usual())
    rest = F.array_except("usual", F.coalesce("unlikely", none))
    return scored.select(key, F.array_sort(F.array_union(rest, F.coalesce("likely", none))).alias("predicted_genres"))


#: Columns that name a row of the movie table.
MOVIE_KEY = ["movie_imdb_link", "movie_title"]


def keyword_rows(movies: DataFrame, key: Sequence[str] = MOVIE_KEY) -> DataFrame:
    """Distinct movie rows that have keywords, saved for the steps that read them."""
    rows = dedup_rows(movies).where(F.col("plot_keywords").isNotNull())
    return saved(rows.select(*key, "genres", "plot_keywords"), "keyword-rows")


def genre_docs(rows: DataFrame, key: Sequence[str] = MOVIE_KEY) -> DataFrame:
    """Rows with genres: the movie, its keyword text, and keywords and genres as arrays."""
    return rows.where(F.col("genres").isNotNull()).select(
        *key, "plot_keywords", keyword_set().alias("keywords"), genre_set().alias("labels")
    )


def genre_from_keywords_model(movies: DataFrame, key: Sequence[str] = MOVIE_KEY) -> DataFrame:
    """Train on every distinct row with keywords and genres, and predict the
    genres of every distinct row that has keywords.

    A prediction depends on the keywords alone, so each keyword text is scored
    once."""
    rows = keyword_rows(movies, key)
    model = fit_genre_model(genre_docs(rows, key))
    texts = rows.select("plot_keywords").distinct().withColumn("keywords", keyword_set())
    predicted = predict_genres(model, texts, "plot_keywords")
    return join_hot_keys(rows, predicted, ["plot_keywords"], list(key)).select(
        *key, "genres", "predicted_genres"
    )


def evaluate_genre_model(movies: DataFrame, test_fraction: float = 0.2, seed: int = 7, key: Sequence[str] = MOVIE_KEY) -> DataFrame:
    """Held-out micro-averaged precision, recall and F1, and the per-genre
    accuracy, beside a baseline that predicts each genre by its prior alone."""
    docs = genre_docs(keyword_rows(movies, key), key)
    held = holdout_flag(F.struct(*key), test_fraction, seed)
    train, test = docs.where(~held), docs.where(held)
    model = fit_genre_model(train)
    predicted = predict_genres(model, test.select("plot_keywords", "keywords").distinct(), "plot_keywords")
    truth = join_hot_keys(test.select("plot_keywords", "labels"), predicted, ["plot_keywords"], ["labels"])
    truth = truth.withColumn("usual", model.usual())
    n_labels = model.priors.count()

    def stats(pred: Column, name: str) -> list[Column]:
        tp = F.sum(F.size(F.array_intersect(pred, "labels")))
        fp = F.sum(F.size(F.array_except(pred, "labels")))
        fn = F.sum(F.size(F.array_except("labels", pred)))
        return [
            F.try_divide(tp, tp + fp).alias(f"{name}_precision"),
            F.try_divide(tp, tp + fn).alias(f"{name}_recall"),
            F.try_divide(2 * tp, 2 * tp + fp + fn).alias(f"{name}_f1"),
            (F.lit(1.0) - (fp + fn) / (F.count(F.lit(1)) * F.lit(max(n_labels, 1)))).alias(f"{name}_accuracy"),
        ]

    return truth.agg(
        F.count(F.lit(1)).alias("test_rows"), *stats(F.col("predicted_genres"), "model"), *stats(F.col("usual"), "baseline")
    )
