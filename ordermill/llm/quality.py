"""Score document quality with boosted trees trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.llm.arrays import count_pairs
from ordermill.llm.boosting import BoostingSettings, Forest, fit_forest
from ordermill.llm.rows import sample_labelled_texts
from ordermill.llm.words import (
    LINE_TOKENIZER,
    WHITESPACE_TOKENIZER,
    TokenizedTexts,
    concat_texts,
    map_chunks,
    apply_text_udf,
)

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".,;:?",
    "exclamation": "!",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}

#: Maps each byte to its character class index; unclassified bytes get the index after the last.
_CLASS_OF_BYTE = bytes(
    [
        chr(byte) in members for members in [*_CHARACTER_CLASSES.values(), chr(byte)]
    ].index(True)
    for byte in range(256)
)

_SHORT_WORD, _LONG_WORD = 3, 15


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text features that distinguish prose from menus, spam and repetitive text.

    Ratios with a zero denominator are 0.
    """

    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    data, text_starts = concat_texts(texts, b"")
    sizes = np.diff(text_starts)
    classes = [*_CHARACTER_CLASSES, "other"]
    bin_ids = np.repeat(np.arange(len(texts)) * len(classes), sizes)
    bin_ids += np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(bin_ids, minlength=len(texts) * len(classes)).reshape(
        -1, len(classes)
    )

    words = TokenizedTexts(texts, WHITESPACE_TOKENIZER)
    lines = TokenizedTexts(texts, LINE_TOKENIZER)
    text_ids = words.owners()
    token_ids = words.encoded()[0]
    lengths = words.ends - words.starts
    term_text_ids, _, term_counts = count_pairs(text_ids, token_ids)
    repeats_previous = (token_ids[1:] == token_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    distinct_lines = sum_by_text(count_pairs(lines.owners(), lines.encoded()[0])[0])
    has_terminal_punct = np.isin(lines.data[lines.ends - 1], list(b'.?"'))

    class_shares = {
        f"{name}_share": ratio(class_counts[:, i], sizes)
        for i, name in enumerate(classes)
    }
    return class_shares | {
        "words": words.counts,
        "mean_word_length": ratio(sum_by_text(text_ids, lengths), words.counts),
        "short_word_share": ratio(
            sum_by_text(text_ids, lengths <= _SHORT_WORD), words.counts
        ),
        "long_word_share": ratio(
            sum_by_text(text_ids, lengths >= _LONG_WORD), words.counts
        ),
        "distinct_word_share": ratio(sum_by_text(term_text_ids), words.counts),
        "once_used_share": ratio(
            sum_by_text(term_text_ids, term_counts == 1), words.counts
        ),
        "word_concentration": ratio(
            sum_by_text(term_text_ids, term_counts * (term_counts - 1)), words.counts**2
        ),
        "stutter_share": ratio(
            sum_by_text(text_ids[1:], repeats_previous), words.counts
        ),
        "words_per_line": ratio(words.counts, lines.counts),
        "distinct_line_share": ratio(distinct_lines, lines.counts),
        "closed_line_share": ratio(
            sum_by_text(lines.owners(), has_terminal_punct), lines.counts
        ),
    }


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most ``max_labelled`` documents that have a ``label``: 1 if good, 0 if not.

    Features come from the text only. Null labels are ignored, and duplicate texts are merged using
    their mean label. If there are no labelled documents, the model always predicts 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.column_stack([batch["label"], _build_feature_matrix(batch["text"])])
        return pa.record_batch({"row": pa.array(list(rows))})

    training_df = map_chunks(
        sample_labelled_texts(documents, labels, max_labelled),
        extract_features,
        "row array<double>",
    )
    num_columns = 1 + len(compute_text_features(pa.array([""])))
    matrix = (
        training_df.toArrow()["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_columns)
    )
    # Sort the rows so that floating-point rounding in training does not depend on partitioning.
    matrix = matrix[np.lexsort(matrix.T)]
    return fit_forest(matrix[:, 1:], matrix[:, 0], settings)


def with_quality_score(documents: DataFrame, forest: Forest) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability that a text is high quality.

    All rows and other columns are preserved. The score depends only on the full text, so duplicates
    get the same score. Null texts are scored as empty strings. Empty input produces empty output.
    """
    score = apply_text_udf(
        lambda texts: forest.predict(_build_feature_matrix(texts)),
        "double",
        col("text"),
    )
    return documents.withColumn("score", score)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))
