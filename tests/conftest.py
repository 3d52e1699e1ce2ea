import base64
import os
import zlib

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("crawlscope-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def compress(html: str, urlsafe: bool = False) -> str:
    raw = zlib.compress(html.encode("utf-8"))
    return (base64.urlsafe_b64encode if urlsafe else base64.b64encode)(raw).decode("ascii")


def write_tables(folder, **tables):
    """Write pandas frames as ``<name>.parquet`` tables in ``folder``."""
    for name, frame in tables.items():
        frame.to_parquet(os.path.join(str(folder), f"{name}.parquet"), index=False, coerce_timestamps="us")
    return str(folder)


def crawl_tables(folder, pages, extra_dictionary=()):
    """Crawl dump and dictionary tables from (doc_id, url, html) rows."""
    ts = pd.Timestamp("2026-05-01", tz="UTC")
    crawl = pd.DataFrame(
        {
            "doc_id": [d for d, _, h in pages if h is not None],
            "fetched_at": [ts for _, _, h in pages if h is not None],
            "payload": [compress(h) for _, _, h in pages if h is not None],
        }
    )
    dictionary = pd.DataFrame(
        {
            "doc_id": [d for d, _, _ in pages] + [d for d, _ in extra_dictionary],
            "url": [u for _, u, _ in pages] + [u for _, u in extra_dictionary],
        }
    )
    return write_tables(folder, crawl_dump=crawl, url_dictionary=dictionary)
