"""Secrets in texts: candidate strings, and a random forest that removes the false ones.

A candidate is a run of at least 16 characters as used in keys and tokens that mixes letters and digits, or
whatever follows an assignment (``password=``, ``token: "``) up to the next white space or quote, however short.
Most such strings are host names, file names, identifiers or plain values. The forest learns from findings that
people have labelled. It sees a candidate's length, how often the kind of character changes, how much of
it words of a dictionary cover, whether it looks like a path or lies in one, the document's
source, and the words around it.

Everything is DataFrame expressions and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.sampling import sample_per_class

TRAINING_PER_LABEL = 10_000  # labelled findings of each label to learn from
CONTEXT = 60  # characters read on either side for the neighbouring words
_KEY_CHARACTERS = "A-Za-z0-9+/_.-"
# Possessive parts keep the search linear in runs of any length.
_KEY = (f"(?<![{_KEY_CHARACTERS}])(?=[A-Za-z+/_.-]*+[0-9])(?=[0-9+/_.-]*+[A-Za-z])[{_KEY_CHARACTERS}]{{16,}}+")
_ASSIGNMENT = "[=:]>?+[ \\t]*+[\"'`]?+"
# Punctuation belongs to a value unless white space or the next assignment follows it. A key inside a value is
# a candidate of its own.
_VALUE = f"(?:(?!{_KEY})(?:[^\\s\"'`=:,;&.)\\]}}>]|[,;&.)\\]}}>]++(?!\\s|$|[\\w-]*+[\"'`]?+[ \\t]*+[=:])))++"
_CANDIDATE = f"({_ASSIGNMENT})({_KEY}|{_VALUE})|({_KEY})"
_MARK = "\x01"
_CHANGES = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"
_NUMBERS = ["length", "changes", "covered", "separators", "in_path"]


def find_candidates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per candidate: the id, ``source``, ``nth`` in its text (from 1), ``candidate``, ``before``, ``after``.

    Null and empty texts have none.
    """
    # Marks around each candidate let one split give the candidates and what lies between them.
    marked = F.regexp_replace(F.translate(F.col(text), _MARK, " "), _CANDIDATE, f"$1{_MARK}$2$3{_MARK}")
    parts = (docs.select(F.col(id_column), F.col(source).alias("source"), F.split(marked, _MARK).alias("parts"))
             .where(F.size("parts") > 1))
    each = parts.select(id_column, "source", "parts", F.explode(F.sequence(F.lit(1), F.floor(F.size("parts") / 2).cast("int"))).alias("nth"))

    def part(shift: int) -> Column:
        return F.element_at("parts", (2 * F.col("nth") + shift).cast("int"))

    return each.select(id_column, "source", "nth", part(0).alias("candidate"),
                       F.substring(part(-1), -CONTEXT, CONTEXT).alias("before"), F.substring(part(1), 1, CONTEXT).alias("after"))


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``candidates`` with the forest's inputs. ``dictionary`` has lower-case words in column ``word``."""
    text = F.col("candidate")
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")
    runs = (candidates.select("candidate").distinct().select("candidate", words)
            .join(dictionary.select("word").distinct(), "word")
            .groupBy("candidate").agg(F.sum(F.length("word")).alias("known")))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return candidates.join(runs, "candidate", "left").select(
        *(candidates[c] for c in candidates.columns),
        F.length(text).cast("double").alias("length"),
        (count(_CHANGES) / F.length(text)).alias("changes"),
        (F.coalesce("known", F.lit(0)) / F.length(text)).alias("covered"),
        count("[/.]").alias("separators"),
        F.col("before").rlike(r"[/\\@]$").cast("double").alias("in_path"),
        F.concat(F.array(F.concat(F.lit("in "), F.coalesce("source", F.lit("")))),
                 _words("before", "before ", last=True), _words("after", "after ", last=False)).alias("words"))


def _words(column: str, prefix: str, last: bool) -> Column:
    """The two nearest words on one side, marked with the side."""
    found = F.regexp_extract_all(F.lower(F.col(column)), F.lit(r"[\p{L}]+|[=:@]"), F.lit(0))
    near = F.slice(F.reverse(found) if last else found, 1, 2)
    return F.transform(near, lambda word: F.concat(F.lit(prefix), word))


def learn_filter(labelled: DataFrame, *, label: str = "is_secret", id_column: str = "doc_id") -> PipelineModel | None:
    """Fit the forest on rows of :func:`with_features` that have a label (1 secret, 0 not).

    About ``TRAINING_PER_LABEL`` findings of each label are used. Without any there is no forest.
    """
    rows = labelled.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    sample = sample_per_class(rows, "label", id_column, TRAINING_PER_LABEL)
    if sample.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=3, featuresCol="features", labelCol="label")
    return Pipeline(stages=[HashingTF(inputCol="words", outputCol="hashed", numFeatures=128, binary=True),
                            VectorAssembler(inputCols=[*_NUMBERS, "hashed"], outputCol="features"), forest]).fit(sample)


def score_candidates(featured: DataFrame, forest: PipelineModel | None, *, id_column: str = "doc_id") -> DataFrame:
    """One row per candidate: id, ``nth``, ``candidate``, ``score`` (0 to 1) and ``is_secret`` (score of 0.5 or more).

    Without a forest nothing is known to be false, and all candidates count as secrets.
    """
    if forest is None:
        return featured.select(id_column, "nth", "candidate", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    score = vector_to_array("probability")
    scored = forest.transform(featured).withColumn("score", F.when(F.size(score) > 1, score[1]).otherwise(0.0))
    return scored.select(id_column, "nth", "candidate", "score", (F.col("score") >= 0.5).alias("is_secret"))
