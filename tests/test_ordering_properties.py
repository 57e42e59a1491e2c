from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlens.functions.ordering import number_rows, running_total

rows = st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 1000)), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None)
@given(data=rows, partitions=st.one_of(st.none(), st.integers(1, 6)))
def test_running_total_equals_single_partition_window(spark, data, partitions):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)], "id long, k long, v long")
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: (r.rt, r.n) for r in number_rows(
        running_total(df, order, F.col("v"), "rt", partitions), order, "n", partitions
    ).collect()}
    w = Window.orderBy(*order)
    expected = {
        r.id: (r.rt, r.n)
        for r in df.select(
            "id",
            F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rt"),
            F.row_number().over(w).alias("n"),
        ).collect()
    }
    assert got == expected
