"""Feature roles and encoding stages.

Roles follow column types: text and boolean columns are categories, integer
and floating columns are numbers, the label is left out. Categories are
indexed by descending frequency (ties alphabetically) and one-hot encoded;
values unseen in training (and nulls) get the extra index ``n`` and encode as
all zeros. Numbers are divided by their sample standard deviation without
centring. The feature vector is the categorical block followed by the scaled
numeric block; rows with a null or NaN number are skipped.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL_TYPES = ("string", "boolean")
NUMERIC_TYPES = ("int", "bigint", "float", "double")


def feature_roles(df: DataFrame, label: str = "target", exclude=()) -> tuple[list[str], list[str]]:
    """(categorical, numeric) feature columns of ``df`` in column order."""
    skip = {label, *exclude}
    cats = [c for c, t in df.dtypes if t in CATEGORICAL_TYPES and c not in skip]
    nums = [c for c, t in df.dtypes if t in NUMERIC_TYPES and c not in skip]
    return cats, nums


def category_text(cats: list[str]) -> SQLTransformer:
    """Stage writing each category as ``=<value>`` into ``<col>_text``.

    Encoded categories become vector attribute names, which may not be empty; the
    prefix keeps every value (including "") distinct and non-empty, keeps nulls
    null and keeps the alphabetical order of ties.
    """
    exprs = ", ".join(f"concat('=', CAST(`{c}` AS STRING)) AS `{c}_text`" for c in cats)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def feature_stages(cats: list[str], nums: list[str], features_col: str = "features") -> list:
    """Stages producing ``features_col``: indicators of each category, then each number by its deviation."""
    if not cats and not nums:
        raise ValueError("no feature columns: need at least one text or numeric column besides the label")
    stages, inputs = [], []
    if nums:
        stages += [VectorAssembler(inputCols=nums, outputCol="numbers", handleInvalid="skip"),
                   StandardScaler(inputCol="numbers", outputCol="numbers_scaled", withMean=False)]
    if cats:
        texts, codes, inputs = ([f"{c}_{kind}" for c in cats] for kind in ("text", "index", "vector"))
        stages += [category_text(cats),
                   StringIndexer(inputCols=texts, outputCols=codes, handleInvalid="keep"),
                   OneHotEncoder(inputCols=codes, outputCols=inputs)]
    inputs = [*inputs, "numbers_scaled"] if nums else inputs
    return [*stages, VectorAssembler(inputCols=inputs, outputCol=features_col)]


def fit_features(df: DataFrame, label: str = "target", exclude=()):
    """Fit the feature stages on ``df``; returns the fitted PipelineModel."""
    cats, nums = feature_roles(df, label, exclude)
    return Pipeline(stages=feature_stages(cats, nums)).fit(df)


def category_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per categorical column and distinct non-null value: frequency and fitted index.

    Index 0 is the most frequent value, ties by value in code-point order; a
    window per column ranks its distinct values only.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
                            for c in cols])).alias("_kv")
    ).select("_kv.*").where(F.col("category").isNotNull())
    freq = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("frequency"))
    rank = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return freq.withColumn("category_index", (F.row_number().over(rank) - 1).cast("int"))


def one_hot(df: DataFrame, col: str, fit_on: DataFrame) -> DataFrame:
    """Index ``col`` as fitted on ``fit_on`` and encode it as an indicator array.

    Adds ``<col>_index`` (n for values unseen in ``fit_on``) and ``<col>_vector``
    (n numbers, all zero for unseen values).
    """
    indexer = StringIndexer(inputCol=f"{col}_text", outputCol=f"{col}_index", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{col}_index"], outputCols=[f"{col}_ohe"])
    model = Pipeline(stages=[category_text([col]), indexer, encoder]).fit(fit_on)
    out = model.transform(df)
    return out.withColumn(f"{col}_index", F.col(f"{col}_index").cast("int")).withColumn(
        f"{col}_vector", vector_to_array(F.col(f"{col}_ohe"))).drop(f"{col}_ohe", f"{col}_text")


def scale(df: DataFrame, cols: list[str], prefix: str = "scaled_") -> DataFrame:
    """Divide each column by its sample standard deviation (0 when it is 0)."""
    assembler = VectorAssembler(inputCols=cols, outputCol="_num", handleInvalid="skip")
    scaler = StandardScaler(inputCol="_num", outputCol="_scaled", withMean=False, withStd=True)
    model = Pipeline(stages=[assembler, scaler]).fit(df)
    arr = vector_to_array(F.col("_scaled"))
    out = model.transform(df)
    return out.withColumns({f"{prefix}{c}": arr[i] for i, c in enumerate(cols)}).drop("_num", "_scaled")
