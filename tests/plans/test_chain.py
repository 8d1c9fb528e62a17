from unittest.mock import Mock

import pytest

from tests.support import (
    AS_OF,
    list_data_files,
    make_df,
    make_resolver_log,
    collect_rows,
)
from zonesift.plans import chain
from zonesift.plans.publish import stored_domain_table


def test_pipeline_aborts_on_stage_failure_and_restart_reuses_completed_stages(
    spark, suffixes, raw_lists, tmp_path, monkeypatch
):
    feed_df = make_df(spark, "domain", ["Good.test", "bad.test", "silent.test"])
    answers_df = make_resolver_log(
        spark,
        ("good.test", "MX", ["5 in.mail.test."]),
        ("good.test", "A", ["192.0.2.1"]),
    )
    work_dir = tmp_path / "work"
    table = stored_domain_table(spark, str(tmp_path / "published"))

    def run_pipeline():
        return chain.feed_to_decision(
            feed_df, answers_df, suffixes, str(raw_lists), str(work_dir), table, AS_OF
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(chain, "build_domain_table", Mock(side_effect=InterruptedError))
        run_pipeline()
    checkpoint_files = list_data_files(work_dir)
    assert checkpoint_files and not table.exists()

    assert collect_rows(
        run_pipeline(),
        "domain",
        "mbp",
        "isp",
        "tld_country",
        "top_domain_rank",
        "decision_flag",
    ) == [
        ("bad.test", None, None, "First", None, False),
        ("good.test", "Mail, Ltd.", "Everyone", "First", 1, True),
        ("silent.test", None, None, "First", None, True),
    ]
    assert checkpoint_files < list_data_files(work_dir)
