"""Brewery type from a listing's other fields, with Spark ML.

Features are hashed counts of the name's words, word pairs and last word,
plus coarse flags (website
host, whether phone, site and coordinates are given), so the feature space has a fixed size
however many listings there are; training and scoring run in the JVM. The
held-out set is a fifth of breweries chosen by hashing brewery_id, so all
rows of one brewery fall on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.web import url_host

# Text fields whose words feed the model. Words of the name carry the
# signal; adding address, city or phone words measured as noise.
TEXT_FIELDS = ("name",)


def _tokens(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    def words(f: str) -> F.Column:
        prefix = F.lit(f + ":")
        found = F.regexp_extract_all(F.lower(F.coalesce(F.col(f), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(found, lambda t: F.concat(prefix, t))

    parts = [words(f) for f in fields]
    # Word pairs and the last word of the name: type words come in pairs
    # ("brew house", "tap room") and usually end the name.
    name = F.regexp_extract_all(F.lower(F.coalesce(F.col("name"), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    pairs = F.arrays_zip(F.slice(name, F.lit(1), F.size(name)).alias("a"), F.slice(name, F.lit(2), F.size(name)).alias("b"))
    parts.append(
        F.transform(F.filter(pairs, lambda z: z["b"].isNotNull()), lambda z: F.concat(F.lit("pair:"), z["a"], F.lit(" "), z["b"]))
    )
    parts.append(F.array(F.concat(F.lit("last:"), F.coalesce(F.try_element_at(name, F.lit(-1)), F.lit("")))))
    flags = F.array(
        F.concat(F.lit("host:"), F.coalesce(url_host("website_url"), F.lit("none"))),
        F.concat(F.lit("has_phone:"), F.col("phone").isNotNull().cast("string")),
        F.concat(F.lit("has_coords:"), F.col("latitude").isNotNull().cast("string")),
        F.concat(F.lit("has_site:"), F.col("website_url").isNotNull().cast("string")),
    )
    return df.withColumn("tokens", F.concat(*parts, flags))


def held_out(id_col: str = "brewery_id", parts: int = 5) -> F.Column:
    """True for the fifth (1/parts) of ids held out from training."""
    return F.pmod(F.xxhash64(id_col), F.lit(parts)) == 0


def train(labelled: DataFrame, fields: Sequence[str] = TEXT_FIELDS, features: int = 1 << 16) -> PipelineModel:
    """Fit a multinomial naive Bayes model on labelled rows (column
    `label_type`): one pass of counting, no iterations."""
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="label_type", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipe.fit(_tokens(labelled, fields))
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)])


def predict(model: PipelineModel, df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """df with predicted_type added."""
    if "label_type" not in df.columns:
        df = df.withColumn("label_type", F.lit(None).cast("string"))
    scored = model.transform(_tokens(df, fields))
    drop = ["tokens", "features", "rawPrediction", "probability", "prediction"]
    return scored.drop(*[c for c in drop if c in scored.columns])


def accuracy(scored: DataFrame) -> float:
    """Share of rows whose predicted_type equals label_type."""
    row = scored.agg(F.avg((F.col("predicted_type") == F.col("label_type")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")
