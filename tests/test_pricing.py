from pyspark.sql import functions as F

from chainlens.operators import pricing as p
from chainlens.sources.schemas import schema_of


def _panel(spark, rows):
    """rows: dicts of the columns that matter; everything else NULL or 0."""
    schema = schema_of("retail_prices")
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in schema.fields}
        base.update(product_id=f"p{i}", month_year=f"01-01-{2000 + i}", qty=1, total_price=1.0,
                    freight_price=1.0, holiday=0, year=2000 + i, month=1)
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_position_uses_rounded_gap(spark):
    rows = [
        dict(unit_price=15.004, comp_1=10.0),
        dict(unit_price=15.01, comp_1=10.0),
        dict(unit_price=5.0, comp_1=10.0),
        dict(unit_price=5.0),
        dict(unit_price=15.0, comp_1=10.0, comp_3=20.0),
    ]
    got = [(x.price_vs_competitor, x.price_position, x.avg_competitor_price)
           for x in p.enrich_prices(_panel(spark, rows)).orderBy("year").collect()]
    assert got[0][1] == "At Market" and got[0][0] == 5.0
    assert got[1][1] == "Above Market"
    assert got[2][:2] == (-5.0, "At Market")
    assert got[3] == (None, "At Market", None)
    assert got[4][2] == 15.0


def test_enrichment_keeps_input_columns_and_revenue_is_stated_total(spark):
    df = _panel(spark, [dict(unit_price=2.0, qty=3, total_price=7.0)])
    out = p.enrich_prices(df)
    assert out.columns[: len(df.columns)] == df.columns
    assert out.collect()[0].revenue == 7.0


def _summary_of(spark, rows):
    enriched = p.enrich_prices(_panel(spark, [dict(r, product_category_name="c") for r in rows]))
    return p.category_price_summary(enriched).collect()[0]


def test_correlation_guards(spark):
    four = _summary_of(spark, [dict(unit_price=float(i), qty=i) for i in range(1, 5)])
    assert four.price_volume_correlation is None
    constant_price = _summary_of(spark, [dict(unit_price=1.0, qty=i) for i in range(1, 7)])
    assert constant_price.price_volume_correlation is None
    constant_qty = _summary_of(spark, [dict(unit_price=float(i), qty=3) for i in range(1, 7)])
    assert constant_qty.price_volume_correlation is None
    line = _summary_of(spark, [dict(unit_price=float(i), qty=10 - i) for i in range(1, 7)])
    assert line.price_volume_correlation == -1.0


def test_holiday_share_counts_only_holiday_one(spark):
    two = _summary_of(spark, [dict(unit_price=1.0, qty=5, holiday=2)] * 1)
    assert two.holiday_qty_share == 0.0
    zero = _summary_of(spark, [dict(unit_price=1.0, qty=0, holiday=1)])
    assert zero.holiday_qty_share == 0.0
    mixed = _summary_of(spark, [dict(unit_price=1.0, qty=1, holiday=1), dict(unit_price=1.0, qty=2, holiday=0)])
    assert mixed.holiday_qty_share == 0.3333


def test_position_counts_sum_to_records(spark, data_root):
    from chainlens.sources.tables import read_source

    enriched = p.enrich_prices(read_source(spark, f"{data_root}/sf0.01", "retail_prices"))
    summary = p.category_price_summary(enriched)
    bad = summary.filter(
        F.col("above_market_count") + F.col("at_market_count") + F.col("below_market_count")
        != F.col("record_count")
    ).count()
    assert bad == 0
    assert p.price_position_counts(enriched).agg(F.sum("records")).collect()[0][0] == enriched.count()


def test_first_category_is_from_earliest_month(spark):
    rows = [
        dict(product_id="x", year=2024, month=2, month_year="01-02-2024", product_category_name="late", unit_price=1.0),
        dict(product_id="x", year=2023, month=12, month_year="01-12-2023", product_category_name="early", unit_price=1.0),
    ]
    out = p.product_price_summary(p.enrich_prices(_panel(spark, rows))).collect()
    assert [(o.product_id, o.product_category_name, o.record_count) for o in out] == [("x", "early", 2)]


def test_summary_job_needs_enriched_stage(spark, data_root, scratch):
    import pytest

    from chainlens.plans import pricing_chain
    from chainlens.sources.stages import MissingStageError

    src = f"{data_root}/sf0.001"
    with pytest.raises(MissingStageError, match="price_metrics_job"):
        pricing_chain.category_price_summary_job(spark, src, scratch)
    enriched = pricing_chain.price_metrics_job(spark, src, scratch)
    categories = pricing_chain.category_price_summary_job(spark, src, scratch)
    products = spark.read.parquet(f"{scratch}/product_price_summary")
    assert categories.count() > 0 and products.count() > 0
    assert products.agg(F.sum("record_count")).collect()[0][0] == enriched.count()


def test_standalone_correlation_matches_summary(spark, data_root):
    from chainlens.sources.tables import read_source

    enriched = p.enrich_prices(read_source(spark, f"{data_root}/sf0.01", "retail_prices"))
    alone = {r[0]: r[1] for r in p.price_volume_correlation(enriched, "product_category_name").collect()}
    summary = {r.product_category_name: r.price_volume_correlation for r in p.category_price_summary(enriched).collect()}
    assert alone == summary
    strict = p.price_volume_correlation(enriched, "product_id", min_rows=1000)
    assert strict.filter(F.col("price_volume_correlation").isNotNull()).count() == 0
