from datetime import datetime

import pytest

from tests.support import make_df, write_archive


@pytest.fixture
def raw_lists(spark, tmp_path):
    """Create a directory of synthetic source files for all nine lookup tables."""
    source_dir = tmp_path / "lists"
    write_archive(source_dir / "top_1m.zip", {"ranks.csv": "1,good.test\n"})
    file_contents = {
        "phishing.txt": "bad.test\nlogin.bad.test\nlogin.good.test\n",
        "malware.txt": "Domain,Family\nworse.test,loader\n",
        "mx_status.csv": (
            "mx_domain,mbp,type,country,mx_status_flag,is_mailable,is_disposable,is_known_mbp,note\n"
            'mail.test,"Mail, Ltd.",Hosted,XA,OK,2,0,,unused\n'
        ),
        "mx_suffix.csv": "suffix,mx_status_flag,mbp,type,country\nco.xa,,State,Public,XA\n",
        "webmail.csv": "domain,wm_country,wm_group,is_webmail\ngood.test,XA,Good,true\n",
        "asn_ip4.csv": "start_int,end_int,isp,isp_country\n0,4294967295,Everyone,XA\n",
        "tld_lookup.csv": "tld1,tld_country,tld_manager\ntest,First,\ntest,Second,\n",
    }
    for file_name, content in file_contents.items():
        (source_dir / file_name).write_text(content)
    create_date_rows = [
        ("good.test", datetime(2020, 1, 1), "unused"),
        ("good.test", datetime(2010, 1, 1), "unused"),
    ]
    make_df(spark, "domain create_date ns", create_date_rows).write.parquet(
        str(source_dir / "create_date.parquet")
    )
    return source_dir
