"""Score a block of search queries against a block of documents; see `cotally.models.search`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotally.kernels.arrays import encode, run_starts


def best_matches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top k documents per search for each pair of blocks, with `n_matched` and `score`.

    `left` holds postings (`word`, `doc_id`, `weight`) and `right` holds terms (`search_id`, `word`).
    """
    for batch in batches:
        for postings, terms in zip(batch["left"], batch["right"], strict=True):
            yield from _top_matches_in_tile(postings.values, terms.values, k)


def _top_matches_in_tile(
    postings: pa.StructArray, terms: pa.StructArray, k: int
) -> Iterator[pa.RecordBatch]:
    vocabulary, word_idx = encode(postings.field("word"))
    terms = terms.filter(pc.is_in(terms.field("word"), vocabulary))
    if not len(terms):
        return
    doc_ids = pc.unique(postings.field("doc_id")).sort(null_placement="at_start")
    word_order = np.argsort(word_idx)
    doc_idx = pc.index_in(postings.field("doc_id"), doc_ids).to_numpy()[word_order]
    weight = postings.field("weight").to_numpy()[word_order]
    offsets = np.searchsorted(word_idx[word_order], np.arange(len(vocabulary) + 1))

    search_ids, search_idx = encode(terms.field("search_id"))
    term_idx = pc.index_in(terms.field("word"), vocabulary).to_numpy()
    order = np.lexsort((term_idx, search_idx))
    results = []
    for i, search_terms in enumerate(
        np.split(term_idx[order], run_starts(search_idx[order])[1:])
    ):
        idx = np.concatenate(
            [np.arange(offsets[term], offsets[term + 1]) for term in search_terms]
        )
        counts = np.bincount(doc_idx[idx])
        scores = np.bincount(doc_idx[idx], weight[idx])
        matched = np.flatnonzero(counts)
        top_idx = matched[
            np.argsort(-np.rint(scores[matched] * 1e9), kind="stable")[:k]
        ]
        results.append(
            (
                np.full(len(top_idx), i),
                top_idx,
                np.int32(counts[top_idx]),
                scores[top_idx],
            )
        )
    search_idx, top_idx, counts, scores = map(
        np.concatenate, zip(*results, strict=True)
    )
    ids = {"search_id": search_ids.take(search_idx), "doc_id": doc_ids.take(top_idx)}
    yield pa.record_batch(ids | {"n_matched": counts, "score": scores})
