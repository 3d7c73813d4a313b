"""Toxicity by a chain of classifiers over judged categories.

Each category has a linear model over the words of a text and the words' first
letters, by which it knows a word in endings it has not seen. The models run in
order, and every later one also sees the probabilities of the earlier. To train
on probabilities as honest as those it will meet, a later model gets the earlier
ones' out-of-fold predictions: each made by a model that has not seen the text.
The last model's own tell from which probability on a text is best called toxic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textvec.llm.text import lower_words
from textvec.session import materialize

#: How many first letters of a word are its stem.
STEM_LENGTH = 4


def words_and_stems(text: Column) -> Column:
    """The words of a text, lower-cased, and then the stem of each, which ends in a dash."""

    def with_stems(words: Column) -> Column:
        return F.concat(words, F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM_LENGTH), F.lit("-"))))

    return F.flatten(F.transform(F.array(lower_words(text)), with_stems))  # finds the words once


@dataclass
class ClassifierChain:
    """A fitted chain; ``models`` holds (category, model) in the order they run. A text
    belongs to the last category from the probability ``threshold`` on."""

    vocabulary: CountVectorizerModel
    models: list[tuple[str, LogisticRegressionModel]]
    threshold: float = 0.5

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with a probability column ``p_<category>`` for each category.
        Null and empty texts have no words and get the models' base rates."""
        rows = self.vocabulary.transform(docs.withColumn("_words", words_and_stems(F.col(text_col))))
        for i, (category, model) in enumerate(self.models):
            rows = with_probability(rows, model, [f"p_{c}" for c, _ in self.models[:i]], f"p_{category}")
        return rows.drop("_words", "_counts")


def with_inputs(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_counts", *earlier], outputCol="_inputs").transform(rows)


def with_probability(rows: DataFrame, model: LogisticRegressionModel, earlier: list[str], name: str) -> DataFrame:
    scored = model.transform(with_inputs(rows, earlier))
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_inputs", "_raw", "_probability", "_prediction")


def best_threshold(chances: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on texts are taken as labelled with the best balance
    (F1) of missed and wrongly taken ones; midway between two that occur."""
    order = np.argsort(-chances, kind="stable")
    chances, right = chances[order], np.cumsum(labels[order])
    last = np.flatnonzero(np.r_[chances[1:] < chances[:-1], True])
    best = last[(2 * right[last] / (last + 1 + labels.sum())).argmax()]
    return float(chances[best : best + 2].mean())


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = 20_000, words: int = 20_000,
    folds: int = 3, penalty: float = 0.002, id_col: str = "doc_id", text_col: str = "text",
) -> ClassifierChain | None:
    """Fit a chain on at most ``most_rows`` labelled texts, those with the smallest
    hashes of their ids. Null labels count as 0; ids that repeat or have no text add
    rows as they join. None if no category has both kinds of examples."""
    judged = labels.select(F.col(id_col).alias("_id"), *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_y{i}") for i, c in enumerate(categories)])
    judged = judged.filter("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("_id"), words_and_stems(F.col(text_col)).alias("_words"))
    sample = materialize(texts.join(F.broadcast(judged), "_id"), "labelled_texts")  # most_rows short rows at most
    both = sample.agg(*[F.countDistinct(f"_y{i}").alias(c) for i, c in enumerate(categories)]).first()
    chosen = [(f"_y{i}", c) for i, c in enumerate(categories) if both[c] == 2]
    if not chosen:
        return None
    vocabulary = CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=words, minDF=5, binary=True).fit(sample)
    rows = vocabulary.transform(sample).drop("_words").withColumn("_fold", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(folds)))
    rows = materialize(rows, "training_rows")
    models, earlier, threshold = [], [], 0.5
    for i, (label, category) in enumerate(chosen):
        learner = LogisticRegression(
            featuresCol="_inputs", labelCol=label, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
            regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=25,
        )
        inputs = with_inputs(rows, earlier)
        models.append((category, learner.fit(inputs)))
        parts = [
            with_probability(rows.filter(F.col("_fold") == k), learner.fit(inputs.filter(F.col("_fold") != k)), earlier, f"p_{category}")
            for k in range(folds)
        ]
        rows = materialize(reduce(DataFrame.union, parts), "out_of_fold")
        earlier = [*earlier, f"p_{category}"]
        if i + 1 == len(chosen):
            seen = np.array(rows.select(earlier[-1], label).collect())  # most_rows at most
            threshold = best_threshold(seen[:, 0], seen[:, 1])
    return ClassifierChain(vocabulary, models, threshold)


def toxic_documents(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"), threshold: float | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per input row: id, the probability of each category and ``toxic``,
    whether the last category's reaches ``threshold``, by default the chain's own.

    Without usable labels all probabilities are null and no text is toxic."""
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    chain = fit_chain(docs, labels, list(categories), id_col=id_col, text_col=text_col)
    scored = chain.transform(rows, "_text") if chain else rows
    for c in categories:
        if f"p_{c}" not in scored.columns:
            scored = scored.withColumn(f"p_{c}", F.lit(None).cast("double"))
    if threshold is None:
        threshold = chain.threshold if chain else 0.5
    last = F.coalesce(F.col(f"p_{categories[-1]}"), F.lit(0.0))
    return scored.select(id_col, *[f"p_{c}" for c in categories], (last >= threshold).alias("toxic"))
