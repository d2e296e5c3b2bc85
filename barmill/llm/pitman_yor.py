"""Score documents with a hierarchical Pitman-Yor bigram model over the full vocabulary.

Follows Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes" (2006), and uses
its Chinese restaurant process terminology. Each context word has a restaurant whose customers are
the tokens that follow it; a dish is a distinct next word. Each table in a context restaurant is in
turn a customer of a shared parent restaurant, which has a uniform base distribution.

Only a few aggregates are collected or broadcast. The model is stored in two DataFrames of
bounded-size shards: *words* and (context, next word) *pairs*. Pairs are sharded by the hash of the
whole pair, so even the most frequent context is spread over all shards. Each Gibbs sweep has two
phases:

- Word shards aggregate their restaurants' table counts, resample the parent, and draw an auxiliary
  gamma variable (the ``openness`` field) per restaurant. Conditioned on that variable, the dishes
  of a restaurant are independent.
- Pair shards resample the table count of every dish. The weight of a new table is the auxiliary
  variable times the parent's predictive probability. A dish with one customer always has one
  table and is skipped.

Each token's predictive probability is averaged over the sweeps after burn-in.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.parcels import (
    HashRouter,
    apply_per_shard,
    outgoing_parcels,
    parcel_schema,
    shard_row,
    shard_schema,
    field_lengths,
    unpack_field,
    build_parcels,
)
from barmill.llm.ragged import to_list_array, dictionary_encode, list_sums, mix64
from barmill.llm.scratch import ScratchTables
from barmill.llm.seating import TableCountSampler
from barmill.llm.texts import document_id, valid_utf8_text, split_words, text_batches

_BYTES_PER_TOKEN = 6
# The two largest shuffles process their shards in sequential waves to bound peak disk usage.
_NUM_WAVES = 2
_BLOCK_SCHEMA = (
    shard_schema("words", "codes", "lengths", "trains")
    + ", doc_ids array<long>, n_tokens long, n_trained long"
)
_VOCABULARY_SCHEMA = shard_schema("words", "counts") + ", n_words long"
_PAIR_SCHEMA = shard_schema(
    "words", "contexts", "dishes", "customers", "senders", "sizes", "asked"
)
_SEATED_PAIR_SCHEMA = shard_schema(
    "tables", outbox=parcel_schema("words", "as_context", "as_dish")
)
_SEATED_WORD_SCHEMA = (
    shard_schema(
        "tables", "parent_mass", outbox=parcel_schema("openness", "parent_mass")
    )
    + ", parent_customers long, parent_tables long"
)
_WORD_RESPONSE_SCHEMA = parcel_schema("counts", "backoff", "parent")
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and parent restaurants, and Gibbs sampler settings.

    The chain is initialised near equilibrium and resamples all customers of a dish at once, so it
    converges within a few sweeps.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        if (
            not discounts_valid
            or min(self.strength, self.parent_strength, self.samples) <= 0
        ):
            raise ValueError(
                "Discounts lie between 0 and 1. Strengths and samples are positive."
            )


class _ParentTotals(NamedTuple):
    """Total customer and table counts of the parent restaurant after a sweep."""

    customers: int
    tables: int


class _Sample(NamedTuple):
    pairs: DataFrame
    words: DataFrame
    parent: _ParentTotals


def _pair_hashes(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) + dishes)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _tokenize(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks of dictionary-encoded words.

    The empty word is each document's end token and also the first context of the next document.
    """
    for block_index, batch in enumerate(text_batches(batches, block_bytes)):
        words = split_words(pc.ascii_lower(batch["text"]))
        words = words.padded(words.counts + 1)
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        row = shard_row(
            TaskContext.get().partitionId() << 32 | block_index,
            words=words.hashes(),
            codes=words.codes.astype(np.int32),
            lengths=words.counts,
            trains=is_train,
        )
        row = row.append_column("doc_ids", to_list_array(batch["doc_id"], [len(batch)]))
        row = row.append_column("n_tokens", [[len(words.codes)]])
        yield from row.append_column(
            "n_trained", [[words.counts[is_train].sum()]]
        ).to_batches()


class _Block:
    """A block of tokenized documents, pre-aggregated by word and by pair before any shuffle."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["shard"][0].as_py()
        self.words = unpack_field(row, "words", np.uint64)
        self.codes = unpack_field(row, "codes", np.int32)
        self.lengths = unpack_field(row, "lengths")
        self.trains = unpack_field(row, "trains", bool)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's pair index, and the context and dish of each distinct pair."""
        contexts = np.roll(self.codes, 1).astype(np.int64)
        token_to_pair, distinct_pairs = dictionary_encode(contexts << 32 | self.codes)
        return (
            token_to_pair,
            distinct_pairs.to_numpy() >> 32,
            distinct_pairs.to_numpy() & 0xFFFFFFFF,
        )

    def trained(self, token_codes: np.ndarray) -> np.ndarray:
        """Count the occurrences of each word or pair code in the training documents."""
        return np.bincount(token_codes, np.repeat(self.trains, self.lengths)).astype(
            np.int32
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        yield from (_Block(pa.table(batch.slice(row, 1))) for row in range(len(batch)))


def _count_words(key: tuple, inbox: pa.Table) -> pa.Table:
    counts = unpack_field(inbox, "counts", np.int32)
    words, index = np.unique(
        unpack_field(inbox, "words", np.uint64)[counts > 0], return_inverse=True
    )
    totals = _sum_by_index(index, counts[counts > 0], len(words))
    row = shard_row(key[0].as_py(), words=words, counts=totals)
    return row.append_column("n_words", [[len(words)]])


def _count_pairs(key: tuple, inbox: pa.Table) -> pa.Table:
    """Aggregate a shard's pair counts, keeping the pairs that occur more than once in training.

    ``asked`` holds a lookup code for each pair a block sent: the pair's count if that is 0 or 1,
    otherwise 2 plus its index among the retained pairs.
    """
    contexts = unpack_field(inbox, "contexts", np.uint64)
    dishes = unpack_field(inbox, "dishes", np.uint64)
    entry_to_pair, pairs = dictionary_encode(contexts ^ mix64(dishes))
    customers = _sum_by_index(
        entry_to_pair, unpack_field(inbox, "counts", np.int32), len(pairs)
    )
    repeated = np.flatnonzero(customers > 1)
    repeated = repeated[np.argsort(pairs.to_numpy()[repeated])]
    pair_to_entry = np.empty(len(pairs), np.int64)
    lookup_codes = np.minimum(customers, 1)
    pair_to_entry[entry_to_pair] = np.arange(len(contexts))
    lookup_codes[repeated] = 2 + np.arange(len(repeated))
    entries = pair_to_entry[repeated]
    codes, words = dictionary_encode(
        np.concatenate([contexts[entries], dishes[entries]])
    )
    return shard_row(
        key[0].as_py(),
        words=words.to_numpy(),
        contexts=codes[: len(repeated)].astype(np.int32),
        dishes=codes[len(repeated) :].astype(np.int32),
        customers=customers[repeated],
        senders=inbox["sender"].to_numpy(),
        sizes=field_lengths(inbox, "contexts"),
        asked=lookup_codes.astype(np.int32)[entry_to_pair],
    )


@dataclass(frozen=True)
class _Sharding:
    """Hash-partitions each block's counts across the word and pair shards."""

    word_shards: int
    pair_shards: int

    def send_words(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            router = HashRouter(block.words, self.word_shards)
            counts = block.trained(block.codes)
            yield from router.send(
                block.number, words=block.words, counts=counts
            ).to_batches()

    def send_pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            token_to_pair, *word_codes = block.pairs()
            contexts, dishes = (block.words[codes] for codes in word_codes)
            parcels = HashRouter(_pair_hashes(contexts, dishes), self.pair_shards).send(
                block.number,
                contexts=contexts,
                dishes=dishes,
                counts=block.trained(token_to_pair),
            )
            yield from parcels.to_batches()


@dataclass(frozen=True)
class _Franchise:
    """Per-shard sampling and scoring steps, given the vocabulary size and training token count."""

    model: PitmanYor
    sharding: _Sharding
    n_words: int
    n_trained: int

    def parent_prediction(self, mass: np.ndarray, parent: _ParentTotals) -> np.ndarray:
        """Return the parent restaurant's predictive probabilities.

        The base distribution is uniform over the vocabulary plus the unknown word.
        """
        strength = self.model.parent_strength
        discount = self.model.parent_discount
        base_mass = (strength + discount * parent.tables) / (self.n_words + 1)
        return (mass.astype(np.float64) + base_mass) / (strength + parent.customers)

    def seat_pairs(
        self,
        sweep: int,
        parent: _ParentTotals,
        shard: int,
        state: pa.Table,
        inbox: pa.Table,
    ) -> pa.Table:
        """Resample each pair's table count and send per-word sums of customers minus tables."""
        words = unpack_field(state, "words", np.uint64)
        customers = unpack_field(state, "customers")
        contexts = unpack_field(state, "contexts", np.int32)
        dishes = unpack_field(state, "dishes", np.int32)
        router = HashRouter(words, self.sharding.word_shards)
        if sweep:
            aux_gamma = router.restore(unpack_field(inbox, "openness", np.float32))[
                contexts
            ]
            mass = router.restore(unpack_field(inbox, "parent_mass", np.float32))[
                dishes
            ]
            rng = np.random.default_rng([self.model.seed, sweep, shard, 0])
            weights = aux_gamma * self.parent_prediction(mass, parent)
            tables = TableCountSampler(self.model.discount).draw(
                customers, weights, rng
            )
        else:
            tables = (customers**self.model.discount).astype(np.int64)
        n_joined = customers - tables
        as_context, as_dish = (
            _sum_by_index(codes, n_joined, len(words)) for codes in (contexts, dishes)
        )
        updates = router.send(
            shard, words=words, as_context=as_context, as_dish=as_dish
        )
        return shard_row(shard, updates, tables=tables)

    def seat_words(
        self,
        sweep: int,
        parent: _ParentTotals,
        shard: int,
        state: pa.Table,
        inbox: pa.Table,
    ) -> pa.Table:
        """Resample the parent's table counts and each context's auxiliary gamma variable.

        Relies on every word occurring as a context exactly as often as it does as a dish.
        """
        model = self.model
        rng = np.random.default_rng([self.model.seed, sweep, shard, 1])
        counts = unpack_field(state, "counts")
        indices = np.searchsorted(
            unpack_field(state, "words", np.uint64),
            unpack_field(inbox, "words", np.uint64),
        )
        tables = counts - _sum_by_index(
            indices, unpack_field(inbox, "as_context"), len(counts)
        )
        customers = counts - _sum_by_index(
            indices, unpack_field(inbox, "as_dish"), len(counts)
        )
        discount = model.parent_discount
        # The parent has a single auxiliary variable, so every shard draws it from the same seed.
        shape = model.parent_strength / discount + parent.tables
        weight = np.random.default_rng([model.seed, sweep, 0, 2]).gamma(shape, discount)
        parent_tables = TableCountSampler(discount).draw(
            customers, weight / (self.n_words + 1), rng
        )
        mass = (customers - discount * parent_tables).astype(np.float32)
        aux_gamma = rng.gamma(model.strength / model.discount + tables, model.discount)
        responses = build_parcels(
            shard,
            inbox["sender"].to_numpy(),
            field_lengths(inbox, "words"),
            openness=aux_gamma.astype(np.float32)[indices],
            parent_mass=mass[indices],
        )
        row = shard_row(shard, responses, tables=tables, parent_mass=mass)
        row = row.append_column("parent_customers", [[customers.sum()]])
        return row.append_column("parent_tables", [[parent_tables.sum()]])

    def answer_words(
        self, parents: list[_ParentTotals], shard: int, state: pa.Table, inbox: pa.Table
    ) -> pa.Table:
        """Return each requested word's count and per-sample backoff and parent probability."""
        state = state.sort_by("sample")
        words = unpack_field(state, "words", np.uint64)
        requested = unpack_field(inbox, "words", np.uint64)
        index = np.searchsorted(words, requested)
        index[np.append(words, np.uint64(0))[index] != requested] = len(words)

        def unpack_with_oov(
            field: str, dtype: type, n_samples: int = len(parents)
        ) -> np.ndarray:
            values = unpack_field(state, field, dtype).reshape(n_samples, len(words))
            return np.pad(values, [(0, 0), (0, 1)])

        counts = unpack_with_oov("counts", np.int64, 1)[0]
        strength = self.model.strength
        backoff_mass = strength + self.model.discount * unpack_with_oov(
            "tables", np.int64
        )
        parent_probs = map(
            self.parent_prediction, unpack_with_oov("parent_mass", np.float32), parents
        )
        return build_parcels(
            shard,
            inbox["sender"].to_numpy(),
            field_lengths(inbox, "words"),
            counts=counts[index],
            backoff=(backoff_mass / (strength + counts)).T.astype(np.float32, "C")[
                index
            ],
            parent=np.stack(list(parent_probs), axis=1, dtype=np.float32)[index],
        )

    def answer_pairs(self, shard: int, state: pa.Table, samples: pa.Table) -> pa.Table:
        """Return each requested pair's discounted count, averaged over the samples."""
        customers = unpack_field(state, "customers")
        discount = self.model.discount
        mean_tables = (
            unpack_field(samples, "tables")
            .reshape(len(samples), len(customers))
            .mean(axis=0)
        )
        mass = np.append([0, 1 - discount], customers - discount * mean_tables).astype(
            np.float32
        )
        lookup_codes = unpack_field(state, "asked", np.int32)
        return build_parcels(
            shard,
            unpack_field(state, "senders"),
            unpack_field(state, "sizes"),
            mass=mass[lookup_codes],
        )

    def score_block(
        self, smoothing: float, _: int, state: pa.Table, inbox: pa.Table
    ) -> pa.Table:
        """Sum each document's log10 probabilities under the bigram and smoothed unigram models."""
        block = _Block(state)
        n_samples = self.model.samples
        token_to_pair, contexts, dishes = block.pairs()
        word_router = HashRouter(block.words, self.sharding.word_shards)
        hashes = _pair_hashes(block.words[contexts], block.words[dishes])
        mass = HashRouter(hashes, self.sharding.pair_shards).restore(
            unpack_field(inbox, "mass", np.float32)
        )
        counts = word_router.restore(unpack_field(inbox, "counts"))
        bigram_probs = mass / (self.model.strength + counts)[contexts]
        backoffs, parent_probs = (
            word_router.restore(
                unpack_field(inbox, field, np.float32).reshape(-1, n_samples)
            )
            .astype(float)
            .T
            for field in ("backoff", "parent")
        )
        for backoff, parent_prob in zip(backoffs / n_samples, parent_probs):
            bigram_probs += backoff[contexts] * parent_prob[dishes]
        unigram_probs = (counts + smoothing) / (
            self.n_trained + smoothing * (self.n_words + 1)
        )
        return pa.table(
            {
                "doc_id": state["doc_ids"][0].values,
                "trained": block.trains,
                "n_tokens": block.lengths,
                "n_known": list_sums((counts > 0)[block.codes], block.lengths),
                "unigram_score": list_sums(
                    np.log10(unigram_probs)[block.codes], block.lengths
                ),
                "score": list_sums(
                    np.log10(bigram_probs)[token_to_pair], block.lengths
                ),
            }
        )


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(total or 0 for total in df.agg(*map(F.sum, columns)).first())


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _split_into_waves(df: DataFrame) -> list[DataFrame]:
    wave_id = F.pmod(F.xxhash64("shard"), F.lit(_NUM_WAVES))
    return [df.filter(wave_id == wave) for wave in range(_NUM_WAVES)]


def _run_chain(
    franchise: _Franchise, scratch: ScratchTables, words: DataFrame, pairs: DataFrame
) -> list[_Sample]:
    """Run the Gibbs sampler and return the stored samples after burn-in. Sweep 0 initialises it."""
    model, samples = franchise.model, []
    pair_counts = pairs.select("shard", "words", "contexts", "dishes", "customers")
    parent = _ParentTotals(franchise.n_trained, franchise.n_words)
    responses = pairs.select("shard", F.col("shard").alias("sender")).limit(0)
    for sweep in range(model.burn_in + model.samples):
        resample = partial(franchise.seat_pairs, sweep, parent)
        pair_state = scratch.store(
            apply_per_shard(pair_counts, responses, resample, _SEATED_PAIR_SCHEMA),
            "seated-pairs",
        )
        resample = partial(franchise.seat_words, sweep, parent)
        updates = outgoing_parcels(pair_state)
        word_state = scratch.store(
            apply_per_shard(words, updates, resample, _SEATED_WORD_SCHEMA),
            "seated-words",
        )
        parent = _ParentTotals(
            *_sum_columns(word_state, "parent_customers", "parent_tables")
        )
        responses = outgoing_parcels(word_state)
        if 0 < sweep <= model.burn_in:
            burn_in_sample = samples.pop()
            scratch.discard(burn_in_sample.pairs, burn_in_sample.words)
        samples.append(_Sample(pair_state, word_state, parent))
    return samples


def _compute_block_responses(
    franchise: _Franchise,
    scratch: ScratchTables,
    blocks: DataFrame,
    words: DataFrame,
    pair_waves: list[DataFrame],
) -> list[DataFrame]:
    """Sample the model and store the pair and word statistics needed to score each block."""
    pairs = _union_all(pair_waves)
    samples = _run_chain(franchise, scratch, words, pairs)
    sampled_states = _union_all(
        sample.pairs.select("shard", F.lit(sample_index).alias("sender"), "tables")
        for sample_index, sample in enumerate(samples)
    )
    requests = pairs.select("shard", "customers", "senders", "sizes", "asked")
    pair_responses = apply_per_shard(
        requests, sampled_states, franchise.answer_pairs, parcel_schema("mass")
    )
    pair_responses = scratch.store(pair_responses, "pair-answers")
    scratch.discard(*pair_waves, *(sample.pairs for sample in samples))
    sampled_states = (
        sample.words.select(
            "shard", F.lit(sample_index).alias("sample"), "tables", "parent_mass"
        )
        for sample_index, sample in enumerate(samples)
    )
    requests = blocks.mapInArrow(
        franchise.sharding.send_words, parcel_schema("words", "counts")
    )
    lookup_words = partial(
        franchise.answer_words, [sample.parent for sample in samples]
    )
    word_responses = apply_per_shard(
        _union_all([words, *sampled_states]),
        requests.drop("counts"),
        lookup_words,
        _WORD_RESPONSE_SCHEMA,
    )
    word_responses = scratch.store(word_responses, "word-answers")
    scratch.discard(words, *(sample.words for sample in samples))
    return [pair_responses, word_responses]


def score_documents(
    docs: DataFrame,
    is_train: Column,
    model: PitmanYor = PitmanYor(),
    smoothing: float = 0.1,
    shard_tokens: int = 1_000_000,
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score all documents.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. Returns
    one row per input row with ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), the log10 probabilities ``unigram_score`` (unigram model with additive ``smoothing``)
    and ``score``, the ``perplexity`` derived from ``score``, and ``train_tokens``. Scores are
    deterministic regardless of input partitioning. Words are identified by 64-bit hashes.

    Null or empty text yields only the end token. Rows where ``is_train`` is null are scored but not
    trained on. Duplicate rows each count, null ids are passed through, extra columns are ignored,
    and empty input returns no rows. With no training data, every token is unknown and scores 0.
    """
    scratch = ScratchTables(docs.sparkSession)
    is_train = F.coalesce(is_train, F.lit(False)).alias("trains")
    texts = docs.select(document_id(), valid_utf8_text().alias("text"), is_train)
    tokenize = partial(_tokenize, shard_tokens * _BYTES_PER_TOKEN)
    blocks = scratch.store(texts.mapInArrow(tokenize, _BLOCK_SCHEMA), "blocks")
    n_tokens, n_trained = _sum_columns(blocks, "n_tokens", "n_trained")
    sharding = _Sharding(
        1 + n_tokens // (2 * shard_tokens), 1 + n_tokens // shard_tokens
    )

    partial_counts = blocks.mapInArrow(
        sharding.send_pairs, parcel_schema("contexts", "dishes", "counts")
    )
    pair_counts = (
        wave.groupBy("shard").applyInArrow(_count_pairs, _PAIR_SCHEMA)
        for wave in _split_into_waves(partial_counts)
    )
    pair_waves = [scratch.store(shards, "pairs") for shards in pair_counts]
    partial_counts = blocks.mapInArrow(
        sharding.send_words, parcel_schema("words", "counts")
    )
    words = scratch.store(
        partial_counts.groupBy("shard").applyInArrow(_count_words, _VOCABULARY_SCHEMA),
        "words",
    )

    franchise = _Franchise(model, sharding, *_sum_columns(words, "n_words"), n_trained)
    responses = _compute_block_responses(franchise, scratch, blocks, words, pair_waves)
    score_block = partial(franchise.score_block, smoothing)
    waves = zip(_split_into_waves(blocks), _split_into_waves(_union_all(responses)))
    scores = _union_all(
        scratch.store(apply_per_shard(*wave, score_block, _SCORE_SCHEMA), "scores")
        for wave in waves
    )
    scratch.discard(blocks, *responses)
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    train_tokens = F.lit(n_trained).cast("long")
    return scores.withColumns({"perplexity": perplexity, "train_tokens": train_tokens})
