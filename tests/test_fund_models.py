"""Test the fund-level models against dense linear algebra references on the same returns."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from marketframe.models import clusters, garch, portfolio, similarity
from marketframe.models.cells import Cells
from marketframe.plans import funds
from tests.compare import run_reference_query

JOBS = {
    "similar_funds": lambda vectors: similarity.similar_funds(vectors, tile_size=16),
    "fund_families": lambda vectors: similarity.fund_families(
        vectors, tile_size=16, cell_size=8
    ),
    "fund_clusters": clusters.fund_clusters,
    "market_factor_loadings": portfolio.market_factor_loadings,
    "risk_parity_weights": portfolio.risk_parity_weights,
    "garch_volatility_models": garch.garch_models,
}


def generate_sector_returns():
    """Generate sector returns, a correlated chain, a negated series, an outlier and duplicates."""
    rng = np.random.default_rng(3)
    market, *sectors = rng.normal(size=(11, 250))
    series = [
        0.6 * market + sector + rng.normal(0, 0.4, 250)
        for sector in sectors
        for _ in range(8)
    ]
    start, end = rng.normal(size=(2, 250))
    series += [
        np.cos(angle) * start + np.sin(angle) * end for angle in np.arange(0, 3, 0.25)
    ]
    series += [
        -series[0],
        np.where(np.arange(250) == 9, 9900, series[1]),
        *[series[2]] * 47,
    ]
    series += [series[2] + rng.normal(0, 0.01, 250) for _ in range(20)] + [
        series[85]
    ] * 2
    return pd.DataFrame(
        series, index=[f"F{fund_id}" for fund_id in rng.permutation(len(series))]
    ).T


def to_vector_df(spark, returns):
    rows = [(ticker, returns[ticker].tolist()) for ticker in returns]
    return spark.createDataFrame(
        rows, "ticker string, vector array<double>"
    ).checkpoint()


@pytest.fixture(scope="module", params=["landed", "sectors", "twins", "single"])
def market(request, spark, awkward_dir):
    """Provide a returns table (one column per fund) and a function to run a model on the funds."""
    if request.param == "landed":
        technicals = run_reference_query("fund_technicals", awkward_dir).to_pandas()
        technicals = technicals.pivot(index="date", columns="ticker")
        returns = technicals.chg_pct_1d.loc[:, technicals.stdev_1d.iloc[-1] > 0].tail(
            250
        )
        return returns, lambda name: getattr(funds, name)(spark, awkward_dir).toPandas()
    returns = generate_sector_returns()
    if request.param != "sectors":
        returns = returns.iloc[:, [0, 2, -1] if request.param == "twins" else [0]]
    vectors = to_vector_df(spark, returns)
    return returns, lambda name: JOBS[name](vectors).toPandas()


def get_results_by_fund(market, model_name):
    returns, run_model = market
    result = run_model(model_name)
    assert sorted(result.ticker) == sorted(returns)
    return returns, result.set_index("ticker").loc[returns.columns]


def test_neighbours_are_top_correlated_funds_excluding_self(market):
    returns, run_model = market
    result = run_model("similar_funds").sort_values("place")
    correlations = returns.corr()
    assert len(result) == returns.shape[1] * min(5, returns.shape[1] - 1)
    for ticker, rows in result.groupby("ticker"):
        peer_correlations = correlations[ticker].drop(ticker)
        assert rows.neighbour.is_unique and rows.place.tolist() == list(
            range(1, len(rows) + 1)
        )
        np.testing.assert_allclose(
            rows.correlation, peer_correlations[rows.neighbour], atol=1e-12
        )
        np.testing.assert_allclose(
            rows.correlation, peer_correlations.nlargest(5), atol=1e-12
        )


def test_families_are_connected_components_of_correlation_graph(market):
    returns, result = get_results_by_fund(market, "fund_families")
    adjacency = returns.corr().to_numpy() >= 0.95
    reachability = np.linalg.matrix_power(adjacency, len(adjacency))
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.family_size.tolist() == reachability.sum(axis=1).tolist()
    assert result.family.tolist() == [
        min(returns.columns[members]) for members in reachability
    ]


def test_most_cells_are_pruned_without_probing(spark):
    returns = generate_sector_returns()
    cells = Cells.build(
        to_vector_df(spark, returns).withColumn("n_copies", lit(1)), 8, cell_size=4
    )
    n_probes = cells.possible_visits(0.95).count()
    assert n_probes < 0.1 * returns.shape[1] * np.count_nonzero(cells.shapes.sizes)


def generate_distinct_funds(n_funds, n_sectors):
    """Generate fund returns from a market factor, one sector factor and idiosyncratic noise."""
    rng = np.random.default_rng(n_funds)
    market, *sectors = rng.normal(size=(n_sectors + 1, 60))
    noise = rng.uniform(0.3, 1.2, (n_funds, 1)) * rng.normal(size=(n_funds, 60))
    series = 0.5 * market + np.array(sectors)[np.arange(n_funds) % n_sectors] + noise
    return pd.DataFrame(series, index=map(str, range(n_funds))).T


def hit_rate(result, returns):
    correlations = np.corrcoef(returns.T) - 2 * np.eye(returns.shape[1])
    fund_ids = result.ticker.astype(int)
    neighbour_ids = result.neighbour.astype(int)
    assert len(result) == 5 * returns.shape[1]
    np.testing.assert_allclose(
        result.correlation, correlations[fund_ids, neighbour_ids], atol=1e-12
    )
    return np.mean(result.correlation >= np.sort(correlations)[fund_ids, -5] - 1e-9)


def test_comparisons_scale_linearly_with_fund_count(spark):
    comparison_counts = []
    for n_funds in (1000, 4000):
        returns = generate_distinct_funds(n_funds, n_sectors=12)
        vectors = to_vector_df(spark, returns)
        cells = Cells.build(vectors.withColumn("n_copies", lit(1)), 2048, cell_size=32)
        probes = similarity.plan_probes(cells, 5).groupBy("cell").count().collect()
        comparison_counts.append(
            sum(cells.shapes.sizes[cell] * count for cell, count in probes)
        )
    assert comparison_counts[1] < min(4.5 * comparison_counts[0], 0.15 * 4000**2)
    assert (
        hit_rate(similarity.similar_funds(vectors, cell_size=32).toPandas(), returns)
        >= 0.9
    )


def test_neighbour_recall_stays_high_without_sector_structure(spark):
    returns = generate_distinct_funds(600, n_sectors=600)
    result = similarity.similar_funds(
        to_vector_df(spark, returns), cell_size=8
    ).toPandas()
    assert hit_rate(result, returns) >= 0.9


def normalise_rows(returns):
    centred = (returns - returns.mean()).T
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def test_funds_are_assigned_to_nearest_centroid(market):
    returns, result = get_results_by_fund(market, "fund_clusters")
    unit_vectors = normalise_rows(returns)
    centroids = unit_vectors.groupby(result.cluster).mean()
    assert len(centroids) == min(8, len(unit_vectors.drop_duplicates()))
    assert all(
        label == min(members.index) for label, members in result.groupby("cluster")
    )
    distances = np.linalg.norm(
        unit_vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(unit_vectors)), centroids.index.get_indexer(result.cluster)
    ]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 0.001) >= 0.99


def test_clustering_cost_is_near_brute_force_optimum(spark):
    returns = generate_sector_returns().iloc[:, [0, 1, 8, 16, 17, 80, 81, 92]]
    unit_vectors = normalise_rows(returns).to_numpy()

    def compute_cost(labels):
        groups = (unit_vectors[np.equal(labels, label)] for label in set(labels))
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    result = clusters.fund_clusters(
        to_vector_df(spark, returns), n_clusters=3
    ).toPandas()
    assert (result.distance**2).sum() <= 1.1 * min(
        map(compute_cost, itertools.product(range(3), repeat=8))
    )


def test_loadings_match_scaled_leading_eigenvector(market):
    returns, result = get_results_by_fund(market, "market_factor_loadings")
    eigenvalues, eigenvectors = np.linalg.eigh(returns.corr())
    leading = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(
        result.loading, leading * np.sqrt(eigenvalues[-1]), atol=1e-10
    )
    np.testing.assert_allclose(
        result.explained_share, eigenvalues[-1] / len(eigenvalues)
    )


def test_risk_parity_weights_equalise_risk_contributions(market):
    returns, result = get_results_by_fund(market, "risk_parity_weights")
    covariance = 0.9 * returns.cov().to_numpy() + 0.1 * np.diag(returns.var())
    contributions = result.weight * (covariance @ result.weight)
    assert (result.weight > 0).all() and result.weight.sum() == pytest.approx(1)
    np.testing.assert_allclose(
        contributions / contributions.sum(), 1 / len(contributions), rtol=1e-9
    )
    np.testing.assert_allclose(result.risk_share, 1 / len(contributions), rtol=1e-9)


def test_garch_loss_is_no_worse_than_grid_search(market):
    returns, result = get_results_by_fund(market, "garch_volatility_models")
    squared_returns = (returns.to_numpy() / 100) ** 2

    def evaluate_garch(alpha, beta):
        variance, loss = squared_returns.mean(axis=0), 0
        omega = (1 - alpha - beta) * variance
        for squared_return in squared_returns:
            loss = loss + np.log(variance) + squared_return / variance
            variance = omega + alpha * squared_return + beta * variance
        return loss, np.sqrt(variance)

    alpha = result.alpha.to_numpy()
    beta = result.beta.to_numpy()
    assert (alpha >= 0).all() and (beta >= 0).all() and (alpha + beta <= 0.99).all()
    expected = evaluate_garch(alpha, beta)
    np.testing.assert_allclose(
        [result.loss, result.next_volatility], expected, rtol=1e-9
    )
    grid = 0.03 * np.array([(a, b) for a in range(34) for b in range(34 - a)])
    assert (
        result.loss <= evaluate_garch(grid[:, :1], grid[:, 1:])[0].min(axis=0) + 1e-6
    ).all()


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, name):
    assert JOBS[name](to_vector_df(spark, pd.DataFrame())).collect() == []
