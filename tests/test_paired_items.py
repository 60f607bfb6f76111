from sluicebox.operators.rules.itemsets import mine_itemsets, paired_items


def test_items_outside_frequent_pairs_are_counted_but_not_mined(spark):
    baskets = ["abcx", "abcy", "abz", "xy", "z", "c"]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, item string")
    assert sorted(
        "".join(sorted(items))
        for (items,) in paired_items(basket_items_df, 2).collect()
    ) == ["ab", "abc", "abc"]
    itemset_counts = {
        "".join(items): n
        for items, n in mine_itemsets(basket_items_df, 0.3).table.collect()
    }
    assert itemset_counts == {
        "a": 3,
        "b": 3,
        "c": 3,
        "x": 2,
        "y": 2,
        "z": 2,
        "ab": 3,
        "ac": 2,
        "bc": 2,
        "abc": 2,
    }
