"""Test the CLI and the jobs that publish multiple tables from one star schema."""

from pathlib import Path

import pytest
from tests.samples import order, write_table
from tillmark import cli
from tillmark.plans.report_refresh import refresh_report_datasets
from tillmark.plans.roles import publish_role_models
from tillmark.sources.staging import ORDERS
from tillmark.streaming.jobs import daily_sales

# Analyses that the business expects the registry to provide.
ANALYSIS_NAMES = """
sales_kpis headline_totals monthly_trend period_growth profit_bridge profit_gap_drivers margin_mix_rate
margin_mix_by_cut profit_change_contributors seasonality_index order_value_by_year monthly_slice
category_performance category_margin_trend margin_excluding_category chronic_underperformers top_products
loss_making_products catalogue_summary product_pareto_curve product_quadrants product_action_list
product_rank_measures product_drillthrough latest_product_description
discount_by_year discount_by_month margin_by_discount_band discount_band_volume deep_discount_cost
deep_discount_by_subcategory discount_band_grid margin_cliff margin_cliff_sensitivity full_price_erosion breakeven_caps
optimise_subcategory_caps cap_exposure cap_profit_bounds cap_survival_grid cap_policy_comparison sales_above_breakeven
customer_activity segment_activity order_frequency_bands top_customers declining_customers revenue_concentration
profit_concentration customer_revenue_bridge cohort_retention cohort_quality rfm_scores rfm_segment_summary
customer_lifecycle_summary win_back_list
region_scorecard region_year_growth state_performance city_performance region_vs_company region_mix_adjusted_margin
returns_net_bridge revenue_waterfall return_rate_trend return_rate_yoy return_rate_by_cut top_returned_products
returned_vs_kept return_rank_overlap
target_variances target_attainment_by_region missing_targets
""".split()
TARGET_AUDIT_NAMES = "targets_file_audit unmapped_target_spellings unused_target_rows targets_repaired_from_thousands"


def test_cli_runs_streaming_job(spark, tmp_path):
    write_table(tmp_path / "landing" / "monday.parquet", ORDERS, [order(), order()])
    assert (
        cli.main(
            ["stream", "daily_sales", str(tmp_path / "landing"), str(tmp_path / "out")]
        )
        == 0
    )
    assert daily_sales(spark, str(tmp_path / "out")).first().revenue == 200


def test_cli_lists_jobs_and_measures(capsys):
    assert cli.main(["jobs"]) == cli.main(["measures"]) == 0
    stdout = capsys.readouterr().out
    assert "margin_cliff(min_lines)" in stdout and "aov: AOV" in stdout


def test_cli_rejects_unknown_parameter_before_running_job():
    with pytest.raises(SystemExit, match="doesn't take depth"):
        cli.main(["run", "margin_cliff", "nowhere", "depth=1"])


def test_readme_lists_all_batch_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in cli.discover_batch_jobs() if f"`{name}`" not in readme
    ] == []
