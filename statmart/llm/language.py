"""Language identification with a linear model over character n-grams."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.linear import LinearModel, NgramSpace, document_frequencies, train
from statmart.llm.samples import labelled_sample

UNDETERMINED = "und"


def train_language_model(docs: DataFrame, per_language: int = 1000) -> LinearModel:
    """Fit a sparse multinomial logistic regression on `text` and `lang` of the given documents.

    Features are TF-IDF weighted character 1- to 3-grams. Document frequencies are counted over
    all of them; the weights are fitted on about `per_language` of each language, chosen by the
    hash of their id, and the temperature on a fifth of those. Rows without a language or a text
    teach nothing.
    """
    space = NgramSpace(characters=(1, 2, 3))
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(known, known, "lang", per_language, per_class=True)
    return train(space, sample["text"].tolist(), sample["lang"].tolist(), document_frequencies(known, space))


def identify_language(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add `lang_pred`, a language that the model knows, and `lang_score`, its calibrated probability.

    The whole text is read. A text that is null or has no letter, and any text if the model knows
    no language, gets `und` with score 0. Columns of these two names are replaced, others stay.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        if not model.classes:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "lang_score": 0.0})
        p = model.probabilities(texts)
        out = pd.DataFrame({"lang_pred": [str(model.classes[k]) for k in p.argmax(1)], "lang_score": p.max(1)})
        out.loc[[not any(map(str.isalpha, t)) for t in texts], ["lang_pred", "lang_score"]] = [UNDETERMINED, 0.0]
        return out

    kept = docs.drop("lang_pred", "lang_score")
    return kept.select("*", predict("text").alias("_language")).select(*[F.col(f"`{c}`") for c in kept.columns], "_language.*")
