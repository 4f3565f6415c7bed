"""Test the ML jobs for accuracy on held-out or synthetic ground truth, and model persistence.

The customers, products and orders built here are synthetic.
"""

from __future__ import annotations

import random
import string
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery import jobs, open_layers
from smeltery.files import materialize
from smeltery.jobs.models.late_shipments import LateShipmentModel
from smeltery.jobs.models.recommendations import mine_association_rules, recommend
from smeltery.jobs.models.segments import SegmentModel
from smeltery.plans.feeds import CRM_SALES
from smeltery.tables import AppendTable, SnapshotTable
from tests.support import (
    assert_rows,
    make_load_time,
    customer,
    make_df,
    load,
    select,
    collect_tuples,
    write_tables,
)

CREATE_DATE_FIELD = {"cst_create_date": date(2025, 1, 1)}


class TestSegments:
    def test_rfm_features_match_reference_and_saved_model_reproduces_segments(
        self, spark, data_dir, folder
    ):
        segments_df = jobs.customer_segments(spark, data_dir, folder.path)
        expected_rfm = select(
            data_dir,
            """SELECT customer_key, DATE '2026-02-01' - max(sales_oder_date), count(*), sum(sales)
               FROM facts
               WHERE customer_key IS NOT NULL AND sales_oder_date <= DATE '2026-02-01'
                 AND isfinite(sales) AND sales > 0
               GROUP BY ALL""",
            facts="gold_facts_sales",
        )
        assert_rows(segments_df.drop("segment"), expected_rfm)
        model = SegmentModel.stored_in(SnapshotTable(folder / "customer_segments"))
        assert_rows(
            model.assign(segments_df.drop("segment")), collect_tuples(segments_df)
        )

    def test_five_segments_explain_most_of_the_variance(self, spark, sample_data):
        rows = np.array(collect_tuples(jobs.customer_segments(spark, sample_data)))
        log_features = np.log1p(rows[:, 1:4])
        segments = rows[:, 4].astype(int)
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        assert set(segments) == set(range(5))

        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2

    def test_identical_customers_share_a_segment(self, spark):
        schema = "recency_days int, order_count bigint, sales double"
        customers_df = make_df(spark, schema, [(3, 1, 0.1)] * 7)
        assigned_df = SegmentModel.fit(customers_df, segments=5).assign(customers_df)
        assert_rows(assigned_df.select("segment").distinct(), [(0,)])


class TestLateShipments:
    def test_scores_every_held_out_order(self, spark, data_dir, folder):
        scored_df = jobs.late_shipment_model(spark, data_dir, folder.path)
        expected = select(
            data_dir,
            """SELECT order_number, allowed, late, coalesce(same_days, overall) FROM (
                   SELECT order_number, sales_due_date - sales_oder_date AS allowed,
                          sales_ship_date > sales_due_date AS late,
                          if(sales_oder_date < DATE '2025-07-01', late::INT, NULL) AS seen,
                          avg(seen) OVER (PARTITION BY allowed) AS same_days,
                          avg(seen) OVER () AS overall
                   FROM facts WHERE allowed IS NOT NULL AND late IS NOT NULL
               ) WHERE seen IS NULL""",
            facts="gold_facts_sales",
        )
        assert_rows(scored_df.drop("late_probability"), [row[:3] for row in expected])
        rows = collect_tuples(scored_df)
        assert all(0 <= row[3] <= 1 for row in rows)

        metrics = AppendTable(folder / "late_shipments" / "errors").read().first()
        assert metrics.scored_orders == len(rows)
        if len(rows) >= 1000:
            mse, baseline_mse = (
                np.mean([(r[3] - r[2]) ** 2 for r in preds])
                for preds in (rows, expected)
            )
            assert metrics.model_error == pytest.approx(mse)
            assert metrics.baseline_error == pytest.approx(baseline_mse)
            assert mse <= 1.02 * baseline_mse

    def test_reloaded_model_predicts_late_rate_per_country(self, spark, folder):
        rng = random.Random(7)
        late_rates = {"Slow": 0.6, "Quick": 0.1, None: 0.3}
        schema = (
            "late boolean, country string, allowed_days int, quantity int, "
            "category string, product_line string, season string"
        )
        training_rows = [
            (rng.random() < late_rates[country], country, 7, 1, None, "Other", "1")
            for country in [*late_rates] * 1000
        ]
        LateShipmentModel.train(make_df(spark, schema, training_rows), folder)

        orders = [(False, country, 7, 1, None, "Other", "1") for country in late_rates]
        unseen = (False, "New", 99, None, "New", None, "2")
        scored_df = LateShipmentModel.load(folder).score(
            make_df(spark, schema, [*orders, unseen])
        )
        probabilities = dict(
            collect_tuples(scored_df.select("country", "late_probability"))
        )
        assert 0.1 < probabilities.pop("New") < 0.6
        assert probabilities == pytest.approx(late_rates, abs=0.05)


class TestRecommendations:
    def test_top_k_pruning_matches_brute_force(self, spark):
        rng = random.Random(8)
        rules = [
            (anchor, item, rng.randrange(5) / 4)
            for anchor in [None, *range(30)]
            for item in rng.sample(
                range(30), 30 if anchor is None else rng.randrange(25)
            )
        ]
        owned = {
            buyer: rng.sample(range(30), n)
            for buyer, n in enumerate([0, 1, 2, 5, 28, 30])
        }
        expected = []
        for buyer, items in owned.items():
            best_scores: dict[int, float] = {}
            for anchor, item, score in rules:
                if anchor in (None, *items) and item not in items:
                    best_scores[item] = max(score, best_scores.get(item, 0))
            ranked = sorted(best_scores.items(), key=lambda rec: (-rec[1], rec[0]))
            expected += [(buyer, rank, *rec) for rank, rec in enumerate(ranked[:3], 1)]

        purchases = [(buyer, item) for buyer, items in owned.items() for item in items]
        recs_df = recommend(
            make_df(spark, "anchor int, item int, score double", rules),
            make_df(spark, "customer_id int, item int", [*purchases, (404, 1)]),
            make_df(spark, "customer_id int", zip(owned)),
            count=3,
        )
        assert_rows(
            recs_df.select("customer_id", "position", "item", "score"), expected
        )

    def test_co_purchased_item_ranks_above_best_seller(self, spark, tmp_path):
        orders = [
            (buyer, [f"frame{buyer % 10}", f"fork{buyer % 10}"]) for buyer in range(400)
        ]
        orders += [(buyer, ["bell"]) for buyer in range(100)]
        held_out = {buyer: f"fork{buyer % 10}" for buyer in range(400, 420)}
        orders += [(buyer, [f"frame{buyer % 10}"]) for buyer in held_out]
        sales = [
            {
                "sls_ord_num": str(n),
                "sls_cust_id": buyer,
                "sls_prd_key": key,
                "sls_order_dt": 0,
            }
            for n, (buyer, keys) in enumerate(orders)
            for key in keys
        ]
        products = [
            {"prd_key": f"AA-BB-{key}", "prd_start_dt": date(2020, 1, 1)}
            for key in {line["sls_prd_key"] for line in sales}
        ]
        data_dir = write_tables(
            tmp_path,
            crm_sales=load(sales, make_load_time(1)),
            crm_products=load(products, make_load_time(1)),
            crm_customers=load(
                [{"cst_id": buyer, **CREATE_DATE_FIELD} for buyer in range(421)],
                make_load_time(1),
            ),
        )
        recs_df = jobs.product_recommendations(spark, data_dir, count=1).filter(
            "customer_id >= 400"
        )
        assert_rows(
            recs_df.select("customer_id", "product_key"),
            [*held_out.items(), (420, "bell")],
        )

    def test_held_out_recall_beats_popularity_baseline(self, spark, sample_data):
        layers = open_layers(spark, sample_data)
        lines_df = layers.cleansed(CRM_SALES).select(
            "sls_ord_num", "sls_cust_id", "sls_prd_key"
        )
        lines_df = lines_df.toDF("basket", "customer_id", "item").dropna()
        is_held_out = F.xxhash64("customer_id", "item") % 5 == 0
        baskets_df = materialize(
            lines_df.filter(~is_held_out).drop("customer_id").distinct()
        )
        purchases_df = materialize(
            lines_df.filter(~is_held_out).drop("basket").distinct()
        )
        held_out_df = materialize(
            lines_df.filter(is_held_out).drop("basket").distinct()
        )
        rules_df = mine_association_rules(
            baskets_df, baskets_df.select("item").distinct(), min_orders=3
        )
        hits, baseline_hits = (
            recommend(
                rule_set,
                purchases_df,
                held_out_df.select("customer_id").distinct(),
                count=5,
            )
            .join(held_out_df, ["customer_id", "item"])
            .count()
            for rule_set in (rules_df, rules_df.filter("anchor IS NULL"))
        )
        assert hits > 1.1 * baseline_hits and hits > 0.1 * held_out_df.count()

    def test_recommends_only_current_products_not_already_purchased(
        self, spark, data_dir
    ):
        ((current_products, customers, purchases),) = select(
            data_dir,
            """SELECT array(SELECT product_key_number FROM products),
                      array(SELECT customer_id FROM customers),
                      array(SELECT (sls_cust_id, sls_prd_key) FROM sales)""",
            products="gold_dim_products",
            customers="gold_dim_customers",
            sales="cleansed_sales",
        )
        eligible = {buyer: set(current_products) - {None} for buyer in customers}
        for buyer, product in purchases:
            eligible.get(buyer, set()).discard(product)
        recs = collect_tuples(jobs.product_recommendations(spark, data_dir))
        assert all(product in eligible[buyer] for buyer, _, product, *_ in recs)
        assert len({(buyer, product) for buyer, _, product, *_ in recs}) == len(recs)
        assert len(recs) == sum(min(len(products), 5) for products in eligible.values())


class TestGoldenRecord:
    def test_merges_duplicate_accounts_but_not_people_sharing_a_name(
        self, spark, tmp_path, folder
    ):
        rng, accounts = random.Random(9), []

        def make_name() -> str:
            return "".join(rng.choices(string.ascii_lowercase, k=6)).title()

        for person in range(600):
            first = make_name()
            last = make_name()
            gender = rng.choice("MF")
            birth_date = date(1950, 1, 1) + timedelta(rng.randrange(15_000))
            country = rng.choice(["DE", "US", "France", "Denmark"])
            accounts.append((person, first, last, birth_date, gender, country))
            accounts += {
                0: [(person, first, last[:-1], birth_date, gender, country)],
                1: [
                    (
                        person,
                        f"{first.upper()}\t",
                        f"{last} (old account)",
                        birth_date,
                        None,
                        country,
                    )
                ],
                2: [(person, first, last, birth_date, gender, "Spain")],
                3: [
                    (
                        -person,
                        first,
                        last,
                        birth_date + timedelta(4000),
                        gender,
                        country,
                    )
                ],
                4: [(-person, make_name(), last, birth_date, gender, country)],
                5: [(person, first, make_name(), birth_date, gender, country)],
            }.get(person % 20, [])

        tables: dict[str, list] = {
            "crm_customers": [],
            "erp_customers": [],
            "erp_locations": [],
        }
        for customer_id, (
            person,
            first,
            last,
            birth_date,
            gender,
            country,
        ) in enumerate(accounts):
            # Customers who changed their surname reuse their customer number on the new account.
            key = f"R{person}" if person % 20 == 5 else str(customer_id)
            fields = {
                "cst_firstname": first,
                "cst_lastname": last,
                "cst_gndr": gender,
                **CREATE_DATE_FIELD,
            }
            tables["crm_customers"].append(
                {"cst_id": customer_id, "cst_key": f"CU{key}", **fields}
            )
            tables["erp_customers"].append({"cid": f"ERXCU{key}", "bdate": birth_date})
            tables["erp_locations"].append({"cid": f"CU-{key}", "cntry": country})
        data_dir = write_tables(
            tmp_path / "data", **{t: load(tables[t], make_load_time(1)) for t in tables}
        )

        golden_df = jobs.customer_golden_record(spark, data_dir, folder.path)
        master_ids = dict(
            collect_tuples(SnapshotTable(folder / "customer_masters").read())
        )
        pairs = list(combinations(range(len(accounts)), 2))
        predicted_matches = {(a, b) for a, b in pairs if master_ids[a] == master_ids[b]}
        true_matches = {(a, b) for a, b in pairs if accounts[a][0] == accounts[b][0]}
        assert len(predicted_matches & true_matches) >= 0.98 * len(predicted_matches)
        assert len(predicted_matches & true_matches) >= 0.95 * len(true_matches)
        relocated_df = golden_df.filter("country = 'Spain'").select("member_count")
        assert_rows(relocated_df, [(2,)] * 30)

    def test_links_erp_rows_with_padded_lowercase_or_misspelt_ids(
        self, spark, tmp_path, folder
    ):
        # No odd customer number has an exact ERP match, so being one digit away from an
        # unmatched number is not evidence of a link.
        exact = {f"CU{n}": f"CU{n}" for n in range(1000, 1200, 2)}
        unnormalized = {" CU1001 ": "CU1001", "erxcu1003": "CU1003"}
        misspelt = {"CV1005": "CU1005", "CUU1007": "CU1007"}
        ids = exact | unnormalized | misspelt | {"CU1209": None, "nobody": None}
        birth_dates = {
            cid: date(1950, 1, 1) + timedelta(offset) for offset, cid in enumerate(ids)
        }
        data_dir = write_tables(
            tmp_path / "data",
            crm_customers=load(
                [customer(n, f"CU{n}") for n in range(1000, 1200)], make_load_time(1)
            ),
            erp_customers=load(
                [{"cid": cid, "bdate": birth_dates[cid]} for cid in ids],
                make_load_time(1),
            ),
        )
        golden_df = jobs.customer_golden_record(spark, data_dir, folder.path)
        assert_rows(
            golden_df.select("customer_number", "birth_date").dropna(),
            [(number, birth_dates[cid]) for cid, number in ids.items() if number],
        )
        unlinked_df = (
            SnapshotTable(folder / "erp_links").read().filter("probability < 0.9")
        )
        reasons = dict(collect_tuples(unlinked_df.select("cid", "kind")))
        assert reasons == {"CU1209": "misspelt", "nobody": "unmatched"}

    def test_every_customer_belongs_to_exactly_one_master(
        self, spark, data_dir, folder
    ):
        golden_df = jobs.customer_golden_record(spark, data_dir, folder.path)
        masters_df = SnapshotTable(folder / "customer_masters").read()
        customers = select(
            data_dir, "SELECT customer_id FROM c", c="gold_dim_customers"
        )
        assert_rows(masters_df.select("customer_id"), customers)
        member_counts = collect_tuples(masters_df.groupBy("master_id").count())
        assert_rows(golden_df.select("master_id", "member_count"), member_counts)


def test_forecast_matches_least_squares_fit(spark, tmp_path):
    rng = random.Random(10)
    units = [rng.choice([0, rng.randint(1, 5 + month)]) for month in range(156)]
    date_keys = [
        (2013 + month // 12) * 10_000 + (month % 12 + 1) * 100 + 15
        for month in range(156)
    ]
    sales = [
        {
            "sls_ord_num": str(key),
            "sls_prd_key": "P",
            "sls_order_dt": key,
            "sls_quantity": quantity,
        }
        for key, quantity in zip(date_keys, units, strict=True)
    ]
    product = {"prd_key": "AA-BB-P", "prd_start_dt": date(2010, 1, 1)}
    data_dir = write_tables(
        tmp_path,
        crm_sales=load(sales, make_load_time(1)),
        crm_products=load([product], make_load_time(1)),
    )

    design_matrix = np.column_stack([np.arange(168), np.eye(12)[np.arange(168) % 12]])
    coeffs, *_ = np.linalg.lstsq(design_matrix[:156], np.log1p(units))
    assert_rows(
        jobs.category_demand_forecast(spark, data_dir),
        [
            (
                "AA_BB",
                date(2026, month, 1),
                forecast,
                float(np.exp(12 * coeffs[0])),
                sum(units),
            )
            for month, forecast in enumerate(
                np.expm1(design_matrix[156:] @ coeffs).tolist(), 1
            )
        ],
    )
