"""Test product quantization and whitening against naive implementations and NumPy's eigensolver."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.llm import queries
from loanloom.llm.eigenvectors import pivoted_cholesky, principal_axes
from loanloom.llm.exact_products import matmul_int64, matmul_unbounded
from loanloom.llm.vector_codes import fit_codebooks, encode_vectors, decode_vectors
from loanloom.llm.whitening import fit_whitening, whiten_vectors
from tests.comparing import assert_same_rows, values
from tests.conditions import simulate_large_tables
from tests.llm.corpora import save_tables

INVALID_VECTORS = [
    None,
    [None] * 8,
    [0.5] * 7 + [None],
    [math.nan] * 8,
    [math.inf] * 8,
    [0.0, -math.inf],
]
CONFLICTING_COLUMNS = (
    "code",
    "code_error",
    "error",
    "packed",
    "whitened",
    "deviation",
    "_record",
    "_salt",
)


def make_vectors_table(
    vectors, ids=None, labels=None, component=pa.float32()
) -> pa.Table:
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(list(vectors), pa.list_(component)),
            "label": pa.array(labels or [0] * len(vectors), pa.int32()),
            **{
                name: pa.array(["x"] * len(vectors), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def make_edge_case_table() -> pa.Table:
    """Build a table with duplicate, short and invalid vectors, and null, repeated and negative IDs.

    The base vectors are coarsely quantized to force distance ties.
    """
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-9, 9, (400, 8)) * np.arange(1, 9) / 512).tolist()
    vectors += [vectors[0]] * 200 + [[], [0.25], [-1e-9] * 8, *INVALID_VECTORS]
    ids = [*range(len(vectors) - 9, 0, -1), 3, None, 3, *range(-6, 0)]
    return make_vectors_table(
        vectors, ids, [(1, 1, 2, None)[n % 4] for n in range(len(vectors))]
    )


@pytest.fixture(params=["sample", "odd", "few", "empty"])
def embeddings(request, sample_data, tmp_path) -> tuple[str, pa.Table]:
    table = {
        "sample": pq.read_table(sample_data / "sf0.01/embeddings.parquet"),
        "odd": make_edge_case_table(),
        "few": make_edge_case_table()[:3],
        "empty": make_vectors_table([]),
    }[request.param]
    return save_tables(tmp_path, embeddings=table), table


def quantize_vectors(table: pa.Table, scale: int) -> tuple[list[dict], np.ndarray]:
    """Return the valid rows sorted by ID, and their vectors quantized to Python integers."""

    def is_valid(vector) -> bool:
        return vector is not None and all(
            c is not None and math.isfinite(c) for c in vector
        )

    rows = [row for row in table.to_pylist() if is_valid(row["embedding"])]
    rows.sort(
        key=lambda row: (row["vec_id"] is None, row["vec_id"] or 0, row["embedding"])
    )
    quantized = [[math.floor(c * scale) for c in row["embedding"]] for row in rows]
    dim = max(map(len, quantized), default=4)
    return rows, np.array(
        [x + [0] * (dim - len(x)) for x in quantized], object
    ).reshape(-1, dim)


def reference_codes(table: pa.Table) -> list[tuple]:
    rows, quantized = quantize_vectors(table, 1024)
    codes = [""] * len(rows)
    errors = [0] * len(rows)
    entries = []
    for subvectors in np.hsplit(quantized.astype(np.int64), 4):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            nearest = np.array(
                [
                    ((codebook - subvector) ** 2).sum(axis=1).argmin()
                    for subvector in subvectors
                ]
            )
            for index in set(nearest):
                codebook[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        for n, subvector in enumerate(subvectors):
            distances = ((codebook - subvector) ** 2).sum(axis=1).tolist()
            codes[n] += f"{distances.index(min(distances)):02x}"
            errors[n] += min(distances)
        entries += codebook.ravel().tolist()
    error_by_label = Counter()
    digest = sha256(",".join(map(str, entries)).encode()).hexdigest()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    return [
        (row["vec_id"], code, error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


@pytest.mark.parametrize(
    "bits", [(1, 1), (24, 24), (27, 28), (5, 50), (44, 44), (62, 62)]
)
@pytest.mark.parametrize("inner", [1, 16, 1000])
def test_limb_matmul_matches_exact_integer_arithmetic(bits, inner):
    rng = np.random.default_rng(inner)
    left, right = (
        rng.integers(-(1 << b), 1 << b, (5, inner), endpoint=True) for b in bits
    )
    left[0], right[0], right[1] = -(1 << bits[0]), -(1 << bits[1]), (1 << bits[1]) - 1
    expected = left.astype(object) @ right.T.astype(object)
    assert (matmul_unbounded(left, right.T) == expected).all()
    assert (
        (matmul_int64(left, right.T).astype(object) - expected) % (1 << 64) == 0
    ).all()


def test_codes_match_reference_k_means(spark, embeddings):
    data_dir, table = embeddings
    with simulate_large_tables(spark):
        assert_same_rows(
            queries.vector_codes(spark, data_dir).collect(), reference_codes(table)
        )


def test_codes_stay_exact_when_float_matmul_would_lose_precision(spark, tmp_path):
    large_vectors = 2**31 + np.random.default_rng(2).integers(-50, 50, (300, 8)) / 1024
    table = make_vectors_table(large_vectors, component=pa.float64())
    actual_df = queries.vector_codes(spark, save_tables(tmp_path, embeddings=table))
    assert_same_rows(actual_df.collect(), reference_codes(table))


def test_reconstruction_error_matches_code_error(spark):
    df = spark.createDataFrame(
        make_vectors_table(np.random.default_rng(3).normal(size=(200, 6)))
    )
    codebooks = fit_codebooks(df, parts=3, entries=32, rounds=2)
    repartitioned_codebooks = fit_codebooks(
        df.repartition(20), parts=3, entries=32, rounds=2
    )
    assert (codebooks.entries == repartitioned_codebooks.entries).all()
    for row in decode_vectors(encode_vectors(df, codebooks), codebooks).collect():
        residual = np.floor(np.array(row.embedding) * 1024) - np.floor(
            np.array(row.restored) * 1024
        )
        assert (len(row.code), residual @ residual, row.packed) == (
            3,
            row.code_error,
            "x",
        )


@pytest.mark.parametrize("component, problem", [(1e7, "overflow"), (1e30, "too large")])
def test_rejects_components_too_large_for_exact_arithmetic(spark, component, problem):
    with pytest.raises(ValueError, match=problem):
        fit_codebooks(
            spark.createDataFrame(make_vectors_table([[component] * 4, [0.0] * 4]))
        )


@pytest.mark.parametrize(
    "size, rank", [(1, 1), (2, 2), (7, 7), (64, 64), (30, 4), (5, 0)]
)
def test_principal_axes_match_numpy_eigendecomposition(size, rank):
    loadings = np.random.default_rng(size).integers(-99, 99, (size, rank)).astype(float)
    covariance = loadings @ loadings.T
    factor, (variances, axes) = pivoted_cholesky(covariance), principal_axes(covariance)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, covariance)
    assert (np.count_nonzero(factor, axis=0) <= size - np.arange(rank)).all()
    assert np.allclose(
        variances, np.linalg.eigvalsh(covariance)[::-1][:rank], rtol=1e-8
    )
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-13)
    assert np.allclose(
        covariance @ axes, axes * variances, atol=1e-13 * covariance.trace()
    )


def test_tiny_and_tied_variances_preserve_precision_and_order():
    variances, axes = principal_axes(np.diag([1e-12, 4.0, 1e12, 4.0]))
    assert variances == pytest.approx([1e12, 4, 4, 1e-12], rel=1e-15, abs=0)
    assert axes.argmax(axis=0).tolist() == [2, 1, 3, 0]


def test_whitening_matches_numpy_reference(spark, embeddings):
    data_dir, table = embeddings
    actual = queries.whitened_embeddings(spark, data_dir).collect()
    rows, quantized = quantize_vectors(table, 256)
    if not rows:
        assert not actual
        return
    distinct_vectors = np.unique(quantized.astype(np.int64), axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    variances, axes = (
        x[..., ::-1] for x in np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    )
    expected = []
    for k in range(min(4, n - 1)):
        axis = axes[:, k] * np.sign(axes[np.abs(axes[:, k]).argmax(), k])
        variance_ratio = float(variances[k] / variances.sum())
        for row, x in zip(rows, quantized):
            whitened = float((x - sums / n) @ axis / variances[k] ** 0.5)
            expected.append(
                (
                    row["vec_id"],
                    k + 1,
                    n,
                    sum((n * x - sums) ** 2),
                    whitened,
                    variance_ratio,
                )
            )
    assert_same_rows([row[:-1] for row in actual], expected)
    (identity_error,) = {row.identity_error for row in actual}
    assert 0 <= identity_error < 1e-12


def test_whitening_is_invariant_to_mean_shift_duplicates_and_partitioning(spark):
    vectors = np.random.default_rng(4).integers(-500, 500, (60, 5)) / 256
    shifted_table = make_vectors_table(
        np.vstack([vectors, vectors[:9]]) + 2.0**34, component=pa.float64()
    )
    model = fit_whitening(
        spark.createDataFrame(make_vectors_table(vectors)).coalesce(1)
    )
    shifted_df = spark.createDataFrame(shifted_table).repartition(7)
    shifted_model = fit_whitening(shifted_df)
    assert (model.components == shifted_model.components).all() and sum(
        shifted_model.explained
    ) == pytest.approx(1)
    whitened = np.array(
        values(
            whiten_vectors(shifted_df.filter("vec_id < 60"), shifted_model), "whitened"
        )
    )
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-12)


def test_deviations_beyond_int64_stay_exact_and_identical_vectors_have_no_components(
    spark,
):
    def whiten(*vectors: list) -> list:
        df = spark.createDataFrame(make_vectors_table(vectors))
        return values(whiten_vectors(df, fit_whitening(df)), "whitened", "deviation")

    assert whiten([2.0**30], [-(2.0**30)]) == [([-1.0], 2**78), ([1.0], 2**78)]
    assert whiten([0.5, 1.0], [0.5, 1.0]) == [([], 0), ([], 0)]
