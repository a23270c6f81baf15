"""Batched matrix operations on product and customer latent factors (the ``tastes`` column)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

Batches = Iterator[pa.RecordBatch]

CUSTOMERS_PER_CHUNK = 2048
PRODUCTS_AT_ONCE = 256


def inner_products(batches: Batches) -> Batches:
    """Yield the Gram matrix of each batch's factors, flattened to ``(cell, value)`` rows."""
    for batch in batches:
        values = (_to_factor_matrix(batch).T @ _to_factor_matrix(batch)).ravel()
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def transformed(matrix: np.ndarray, batches: Batches) -> Batches:
    """Multiply each product's factor vector by ``matrix`` and round the result."""
    for batch in batches:
        factors = np.rint(_to_factor_matrix(batch) @ matrix)
        yield pa.record_batch(
            {"product_id": batch["product_id"], "tastes": list(factors)}
        )


def best_products(shelf: Broadcast, count: int, batches: Batches) -> Batches:
    """Yield each customer's top ``count`` product indices and scores, excluding those ``bought``.

    ``shelf`` holds the product factors and priors. Products are scored in descending order of
    factor norm. Scoring stops for a customer once no remaining product can enter their top
    ``count``, so most of the long tail is pruned. Ties go to the lowest product index.
    """
    product_factors, prior = shelf.value
    norms = np.linalg.norm(product_factors, axis=1)
    order = np.argsort(-norms)
    for batch in batches:
        for start in range(0, len(batch), CUSTOMERS_PER_CHUNK):
            customers = batch.slice(start, CUSTOMERS_PER_CHUNK)
            top_products, scores = _top_k_products(
                customers, product_factors, prior, order, count
            )
            customer_ids = customers["customer_id"].take(
                np.repeat(np.arange(len(customers)), count)
            )
            columns = {
                "customer_id": customer_ids,
                "product": top_products.ravel(),
                "score": scores.ravel(),
            }
            yield pa.record_batch(columns).filter(np.isfinite(scores.ravel()))


def _top_k_products(
    customers: pa.RecordBatch,
    product_factors: np.ndarray,
    prior: np.ndarray,
    order: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    user_factors = _to_factor_matrix(customers)
    purchases = customers["bought"]
    buyer_indices = np.repeat(
        np.arange(len(purchases)), purchases.value_lengths().fill_null(0).to_numpy()
    )
    purchased_ranks = np.argsort(order)[purchases.flatten().to_numpy()]
    # Pad the score bound for floating-point error, since products that can only tie must be scored.
    user_norms = np.linalg.norm(user_factors, axis=1) * (1 + 1e-9)
    max_prior = prior.max(initial=0)
    top_products = np.zeros((len(user_factors), count), np.int64)
    top_scores = np.full((len(user_factors), count), -np.inf)
    for start in range(0, len(order), PRODUCTS_AT_ONCE):
        products = order[start : start + PRODUCTS_AT_ONCE]
        is_active = (
            top_scores[:, -1]
            <= user_norms * np.linalg.norm(product_factors[products[0]]) + max_prior
        )
        if not is_active.any():
            break
        scores = user_factors[is_active] @ product_factors[products].T + prior[products]
        in_block = (
            is_active[buyer_indices]
            & (purchased_ranks >= start)
            & (purchased_ranks < start + len(products))
        )
        scores[
            np.cumsum(is_active)[buyer_indices[in_block]] - 1,
            purchased_ranks[in_block] - start,
        ] = -np.inf
        candidates = np.hstack(
            [top_products[is_active], np.broadcast_to(products, scores.shape)]
        )
        scores = np.hstack([top_scores[is_active], scores])
        ranking = np.lexsort((candidates, -scores))[:, :count]
        top_products[is_active] = np.take_along_axis(candidates, ranking, axis=1)
        top_scores[is_active] = np.take_along_axis(scores, ranking, axis=1)
    return top_products, top_scores


def _to_factor_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["tastes"].flatten().to_numpy().reshape(len(batch), -1)
