"""SentencePiece encoding with multiple distinct sampled segmentations, and decoding.

Training on different segmentations of the same text (subword regularization) makes a model robust
to how words are split. Samples are drawn without replacement, and their inclusion probabilities
can be used to compute an unbiased weighted loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import (
    CHUNK_BYTES,
    WordBatch,
    split_ranges_by_size,
    split_batches,
    flatten_bytes,
    counts_to_offsets,
)
from ledgerhound.llm.expressions import text_or_empty
from ledgerhound.llm.gumbel_search import Path, Sample, sample_paths
from ledgerhound.llm.lattice import Lattice, Vocabulary
from ledgerhound.llm.tables import broadcast_tokenizer_file

register_pickle_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"

# More text per lattice means more word reuse. This size needs about 150 MB of memory.
_LATTICE_BYTES = 3 * 1024 * 1024
_SAMPLE_COLUMNS = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full text, without a shuffle.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    ``alpha``: 0 samples uniformly, and large values favour the best segmentation. Sampling is
    deterministic given ``seed``, ``doc_id`` and the text, so reruns, duplicate rows and task
    retries produce the same results.

    Returns one row per sample: ``doc_id``, ``sample`` (zero-based, in draw order), ``ids``,
    ``log_probability``, ``log_inclusion`` and ``round_trip``, which is true if the ids decode to
    the original text. It is false only if the model's normalization alters the text, as for U+2581.

    If a text has fewer segmentations than requested, all are returned with a ``log_inclusion`` of
    0. A null or empty text therefore yields one row with empty ``ids``. A null ``doc_id`` is hashed
    into a seed like any other.
    """
    if samples < 1:
        raise ValueError("At least one sample must be drawn")
    doc_seed = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
    texts = docs.select("doc_id", doc_seed.alias("key"), text_or_empty().alias("text"))
    model = broadcast_tokenizer_file(docs.sparkSession, model_path, DEFAULT_MODEL)
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SAMPLE_COLUMNS)])
    return texts.mapInArrow(partial(_encode_batches, model, samples, alpha), schema)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into ``text``, overwriting any existing column of that name.

    A null array decodes to null. Null elements and control ids are skipped, and an
    out-of-vocabulary id raises an error.
    """
    model = broadcast_tokenizer_file(df.sparkSession, model_path, DEFAULT_MODEL)

    @arrow_udf("string")
    def decode_ids(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for ids in id_batches:
            offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            texts = vocabulary.decode(ids.flatten().to_numpy(), offsets)
            yield pa.array(
                texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
            )

    return df.withColumn("text", decode_ids(array_compact("ids")))


def _encode_batches(
    model: Broadcast, samples: int, alpha: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(model.value)
    for chunk in split_batches(batches, _LATTICE_BYTES):
        texts = [vocabulary.normalize(text.as_py()) for text in chunk["text"]]
        words = WordBatch.of(pa.array(texts, pa.large_binary()), _is_word_start)
        lattice = Lattice.of(words.distinct, vocabulary, alpha)
        for start, end in split_ranges_by_size(
            np.array([len(text) for text in texts]), CHUNK_BYTES
        ):
            sub_batch = chunk.slice(start, end - start)
            samples_by_doc = _sample_texts(
                lattice, words, start, sub_batch["key"].to_pylist(), samples
            )
            yield _to_record_batch(sub_batch, samples_by_doc, lattice, vocabulary)
        del lattice


def _is_word_start(letters: np.ndarray) -> np.ndarray:
    is_space = letters == ord(" ")
    return is_space & ~np.roll(is_space, 1)


def _sample_texts(
    lattice: Lattice,
    words: WordBatch,
    start_index: int,
    doc_seeds: list[int],
    samples: int,
) -> list[list[Sample]]:
    """Sample segmentations of consecutive texts, using a separately seeded RNG for each text."""
    word_offsets = words.first_of_text[start_index : start_index + len(doc_seeds) + 1]
    base_offset = words.places[word_offsets[0]]
    word_byte_offsets = (
        words.places[word_offsets[0] : word_offsets[-1] + 1] - base_offset
    )
    text_byte_offsets = words.places[word_offsets] - base_offset
    entry_nodes = flatten_bytes(words.distinct)[1][
        words.indices[word_offsets[0] : word_offsets[-1]]
    ]
    nodes = (entry_nodes - word_byte_offsets[:-1]).repeat(
        np.diff(word_byte_offsets)
    ) + np.arange(word_byte_offsets[-1])

    rngs = [np.random.default_rng(doc_seed) for doc_seed in doc_seeds]
    draws = [
        rng.random((samples, n), np.float32)
        for rng, n in zip(rngs, np.diff(text_byte_offsets))
    ]
    walks = []
    for row in np.hstack(draws):
        selected_arcs = lattice.walk(entry_nodes, word_byte_offsets[:-1], row)
        starts = np.flatnonzero(selected_arcs >= 0)
        arcs, path_offsets = (
            selected_arcs.take(starts).astype(np.intp),
            starts.searchsorted(text_byte_offsets).tolist(),
        )
        walks.append(
            [
                Path(arcs[a:b], starts[a:b])
                for a, b in zip(path_offsets, path_offsets[1:])
            ]
        )
    return [
        sample_paths(lattice, nodes, doc_paths, rng)
        for doc_paths, rng in zip(zip(*walks), rngs)
    ]


def _to_record_batch(
    docs: pa.RecordBatch,
    samples_by_doc: list[list[Sample]],
    lattice: Lattice,
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    doc_indices = np.arange(len(samples_by_doc)).repeat(
        [len(doc_samples) for doc_samples in samples_by_doc]
    )
    arcs, log_probabilities, log_inclusions = zip(
        *(sample for doc_samples in samples_by_doc for sample in doc_samples)
    )
    ids = lattice.piece.take(np.concatenate(arcs))
    offsets = counts_to_offsets(list(map(len, arcs)))
    texts = docs["text"].to_pylist()
    decoded = vocabulary.decode(ids, offsets)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "sample": pa.array(
                [i for doc_samples in samples_by_doc for i in range(len(doc_samples))],
                pa.int32(),
            ),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            "log_probability": pa.array(log_probabilities, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
            "round_trip": [
                text == texts[doc_index]
                for text, doc_index in zip(decoded, doc_indices)
            ],
        }
    )
