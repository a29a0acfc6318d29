"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings. Its features are a candidate's length,
character class transition rates, dictionary word coverage, document path and surrounding words.

Null and empty texts produce no findings, and a null path produces no tokens. Texts are scanned in
full. Rows are not deduplicated, so duplicate rows produce duplicate findings, and null ids pass
through. Findings with a null label are ignored. Without training data, no candidate is filtered
out. Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    substring,
    transform,
)

from strongroom.llm.batches import apply_text_udf, iter_chunks
from strongroom.llm.columns import text_or_empty
from strongroom.llm.learning import balanced_sample
from strongroom.storage.scratch import as_table, new_scratch_dir, working_tables

_SECRET_NAME_PATTERN = r"\b[\w-]{0,64}?(?i:pass(?:word|wd|phrase)|pwd|secret|token|key)"
# Lines of an ASCII-armoured key end in whitespace, or in escaped newlines inside a JSON string.
_LINE_END_PATTERN = r"(?:\s|\\[rn])"
_PEM_BEGIN_PATTERN = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----{_LINE_END_PATTERN}*"
)
_PEM_HEADER_PATTERN = (
    rf"[A-Za-z][\w-]{{0,31}}: [^\n\\]{{0,200}}(?:\n|\\[rn]){_LINE_END_PATTERN}*"
)
_PEM_LINE_PATTERN = "[A-Za-z0-9+/=]+"
# Candidate patterns by kind of secret. Each has exactly one capture group, which holds the value.
_PATTERNS = {
    "private_key": f"{_PEM_BEGIN_PATTERN}(?:{_PEM_HEADER_PATTERN})*({_PEM_LINE_PATTERN}(?:{_LINE_END_PATTERN}+{_PEM_LINE_PATTERN})*)",
    "url_password": r"://[^\s/:@]{1,64}:([^\s/@]{4,})@",
    "assigned": _SECRET_NAME_PATTERN + r"""["']? ?[:=] ?["']?([^\s"',;]{6,})""",
    "long_token": r"\b([A-Za-z0-9][A-Za-z0-9+/_-]{15,}={0,2})",
}
_CANDIDATE_PATTERN = re.compile("|".join(_PATTERNS.values()), re.ASCII)
_CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", "^a-zA-Z0-9")
_CONTEXT_CHARACTERS = 48
_WORD_LENGTHS = range(3, 25)


@dataclass(frozen=True)
class SecretModel:
    """A random forest, its word coverage dictionary and its path and context token vocabulary."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]
    cues: tuple[str, ...]


def find_secret_candidates(docs: DataFrame, path_col: str) -> DataFrame:
    """Return doc_id, path, kind, start, stop, value, before and after for each candidate secret.

    `path_col` names the column with the document's source path. Character offsets are zero-based.
    Add a boolean `is_secret` column to use these rows as labelled training data.
    """
    fields = {"kind": "string", "start": "int32", "stop": "int32"}
    fields |= dict.fromkeys(["value", "before", "after"], "string")

    def extract_candidates(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine, which is far faster than searching for match offsets.
        has_match = pc.match_substring_regex(texts, _CANDIDATE_PATTERN.pattern)
        candidates = [
            list(_iter_candidates(text))
            for text in pc.if_else(has_match, texts, "").to_pylist()
        ]
        return pa.array(candidates, pa.list_(pa.struct(fields)))

    fields_ddl = ", ".join(
        f"{name}: {dtype.removesuffix('32')}" for name, dtype in fields.items()
    )
    candidates = apply_text_udf(extract_candidates, f"array<struct<{fields_ddl}>>")
    return docs.select(
        "doc_id", col(path_col).cast("string").alias("path"), inline(candidates)
    )


def find_common_words(docs: DataFrame, size: int = 50_000) -> frozenset[str]:
    """Build a dictionary of the most frequent alphabetic ASCII words in the corpus.

    Returns at most `size` words; if a tie spans the cutoff, all tied words are excluded. The cutoff
    frequency is computed first to avoid collecting words that would then be discarded.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch[0], 1 << 23):
                counts = (
                    pc.ascii_split_whitespace(pc.ascii_lower(texts))
                    .flatten()
                    .value_counts()
                )
                alphabetic = counts.filter(pc.ascii_is_alpha(counts.field("values")))
                yield pa.RecordBatch.from_arrays(
                    alphabetic.flatten(), ["word", "count"]
                )

    counts = docs.select(text_or_empty()).mapInArrow(
        count_words, "word string, count bigint"
    )
    counts = counts.where(F.length("word").between(_WORD_LENGTHS[0], _WORD_LENGTHS[-1]))
    with working_tables(docs.sparkSession) as materialize:
        totals = materialize(
            counts.groupBy("word").agg(F.sum("count").alias("uses")).where("uses > 1")
        )
        # The global window is small: n occurrences have fewer than sqrt(2n) distinct frequencies.
        cumulative_words = F.sum("count").over(Window.orderBy(desc("uses")))
        ranks = totals.groupBy("uses").count().withColumn("words", cumulative_words)
        cutoff = ranks.where(col("words") > size).agg(F.max("uses")).first()[0] or 0
        return frozenset(
            row.word for row in totals.where(col("uses") > cutoff).collect()
        )


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_examples: int = 200_000,
    max_vocab_size: int = 200,
    trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Fit a random forest on at most `max_examples` findings, class-balanced on `is_secret`.

    The `max_vocab_size` most frequent path and context tokens become features.
    """
    input_cols = ["path", "value", "before", "after"]
    labelled = findings.select(*input_cols, col("is_secret").cast("int").alias("label"))
    sample = balanced_sample(
        labelled.dropna(subset=["label", "value"]), input_cols, max_examples
    )
    with working_tables(findings.sparkSession) as materialize:
        sample = materialize(sample)
        if sample.isEmpty():
            return SecretModel(None, dictionary, ())
        counts = (
            sample.select(explode(_context_tokens()).alias("cue"))
            .groupBy("cue")
            .count()
        )
        vocab = tuple(
            row.cue for row in counts.orderBy(desc("count"), "cue").take(max_vocab_size)
        )
        # Bagging samples by row position, so a fixed order makes training deterministic.
        sorted_sample = sample.repartition(1).sortWithinPartitions(*input_cols, "label")
        examples = materialize(
            sorted_sample.select("label", _build_features(dictionary, vocab))
        )
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=12, featureSubsetStrategy="onethird", seed=seed
        )
        # Save and reload: a newly fitted model references the session, which may not serialize.
        model_path = new_scratch_dir(findings.sparkSession)
        forest.fit(examples).save(model_path)
    return SecretModel(
        RandomForestClassificationModel.load(model_path), dictionary, vocab
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path_col: str, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, kind, start, stop, preview, probability and `is_secret` for each candidate.

    The preview is the first quarter of the value, capped at four characters, so that reports do not
    leak credentials. Candidates are persisted only for the duration of classification.
    """
    with working_tables(docs.sparkSession) as materialize:
        return as_table(
            _classify_candidates(
                materialize(find_secret_candidates(docs, path_col)), model, threshold
            )
        )


def _classify_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float
) -> DataFrame:
    probability = lit(1.0)
    if model.forest is not None:
        featurized = candidates.select(
            "*", _build_features(model.dictionary, model.cues)
        )
        candidates = model.forest.transform(featurized)
        probability = 1 - vector_to_array(col("probability"))[0]
    return candidates.select(
        "doc_id",
        "kind",
        "start",
        "stop",
        F.left("value", least(lit(4), (F.length("value") / 4).cast("int"))).alias(
            "preview"
        ),
        probability.alias("probability"),
        (probability >= threshold).alias("is_secret"),
    )


def _iter_candidates(text: str) -> Iterator[tuple]:
    kinds = list(_PATTERNS)
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, stop = match.span(match.lastindex)
        before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        after = text[stop : stop + _CONTEXT_CHARACTERS]
        yield kinds[match.lastindex - 1], start, stop, text[start:stop], before, after


def _context_tokens() -> Column:
    """Return tokens for the path, the two words before the value, the one after, and its prefix."""

    def tokenize(col_name: str) -> Column:
        return regexp_extract_all(lower(text_or_empty(col_name)), lit(r"\p{L}+"), 0)

    tokens_by_source = {
        "path": tokenize("path"),
        "before": F.slice(reverse(tokenize("before")), 1, 2),
        "after": F.slice(tokenize("after"), 1, 1),
        "opens": array(substring("value", 1, 4)),
    }

    def tag_tokens(source: str) -> Column:
        return transform(
            tokens_by_source[source], lambda token: concat(lit(f"{source}:"), token)
        )

    return concat(*map(tag_tokens, tokens_by_source))


def _build_features(dictionary: frozenset[str], vocab: tuple[str, ...]) -> Column:
    def compute_coverage(values: pa.Array) -> pa.Array:
        return pa.array(
            [_dictionary_coverage(value, dictionary) for value in values.to_pylist()],
            pa.float64(),
        )

    def match_rate(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / greatest(F.length("value"), lit(1))

    char_classes = [f"[{chars}]" for chars in _CHARACTER_CLASSES]
    transitions = [
        f"{left}(?={right})"
        for left in char_classes
        for right in char_classes
        if left != right
    ]
    match_rates = map(
        match_rate,
        [
            *char_classes,
            "[0-9a-fA-F]",
            r"(.)(?=\1)",
            "|".join(transitions),
            *transitions,
        ],
    )
    numeric_features = array(
        F.length("value"),
        apply_text_udf(compute_coverage, "double", "value"),
        *match_rates,
    )

    def multi_hot_encode(tokens: Column) -> Column:
        return transform(
            lit(list(vocab)), lambda token: array_contains(tokens, token).cast("double")
        )

    context_features = transform(array(_context_tokens()), multi_hot_encode)[0]
    return array_to_vector(concat(numeric_features, context_features)).alias("features")


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters in dictionary words, using leftmost-longest matching."""
    covered_chars = 0
    for letters in re.findall("[a-z]{3,}", value.lower()):
        start = 0
        while start < len(letters):
            prefixes = (
                letters[start : start + length] for length in reversed(_WORD_LENGTHS)
            )
            word = next((prefix for prefix in prefixes if prefix in dictionary), "")
            covered_chars += len(word)
            start += len(word) or 1
    return covered_chars / max(len(value), 1)
