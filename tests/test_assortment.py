"""SKU recommendations on a hand-sized peer group."""

from shelfcast.operators.assortment import sku_recommendations


def test_recommends_what_most_peers_buy(spark):
    names = "Outlet_ID string, SKU_ID string, Year int, Month int, Volume_Liters double"
    lines = [
        ("a", "x", 2024, 1, 2.0), ("a", "x", 2024, 1, 4.0), ("a", "x", 2024, 3, 2.0),
        ("b", "x", 2024, 1, 10.0), ("b", "y", 2024, 1, 1.0), ("c", "y", 2024, 1, 3.0),
        ("other", "z", 2024, 1, 9.0), ("c", "X", 2024, 1, 3.0),
    ]
    outlets = [(o, "Kiosk", "Small") for o in "abc"] + [("other", "Hotel", "Small"), ("idle", "Kiosk", "Small")]
    table = spark.createDataFrame(outlets, "Outlet_ID string, Outlet_Type string, Outlet_Size string")
    found = {tuple(r) for r in sku_recommendations(spark.createDataFrame(lines, names), table).collect()}
    assert found == {("c", "x", 2 / 3, 7.0), ("a", "y", 2 / 3, 2.0)}
    assert sku_recommendations(spark.createDataFrame([], names), table).count() == 0
