"""Tables built from hard-coded values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from luresift.runtime import create_local_df
from luresift.sources.tables import LABELLED, REGISTRY

# Brand codes that well-known Indian senders use, by sector.
_WELL_KNOWN_CODES = {
    "bank": """
        HDFCBK HDFCBN HDFCMF HDFCSL SBIINB SBICRD SBISMS SBIUPI SBIMF ICICIB ICICIN AXISBK AXISBN KOTAKB
        INDUSB INDUSIN YESBNK PNBSMS PNBNET BOISMS CANBNK UNIONB CENTBK IDBIBK RBLBNK FEDBKM FEDBNK SCBKMS
        CITIBK HSBCIN DEUBNK DBSBNK BAJAFN BAJAJ LICIND LICIOF
    """,
    "wallet": "PAYTMB PAYTM GPAY PHONEPE PHONPE BHIMPAY BHIM MOBIKW FREECRG AMAZON AMZNIN CREDAPP CRED",
    "finance": "ZERODHA ZEROD GROWWAP GROWW NIPPON MIRAE ANGELB UPSTOX POLICYB PBAZAAR NPSCAN AXISMF",
    "telecom": "AIRTEL AIRTELIN JIONET JIOIND BSNLSM BSNL VODAIN VODAFONE IDEACEL IDEA TATASKY TATADTH",
    "commerce": """
        FLIPKRT SWIGGY ZOMATO UBER OLA IRCTC IRTCSM MMTRIP MAKEMY CLEARTR YATRA OLAMONY NYKAAFS NYKAA
        MEESHO MYNTRA BIGBSK ZEPTO DUNZO
    """,
    "public": "GOVTIN INCOMETAX ITDEPT EPFOHO EPFINDIA UIDAI NSDL CDSL",
}


def read_registry(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the sender registry at ``location``, or use the built-in well-known codes if it is ``None``."""
    if location is not None:
        return REGISTRY.read(spark, location)
    rows = [
        (code, None, sector)
        for sector, codes in _WELL_KNOWN_CODES.items()
        for code in codes.split()
    ]
    return create_local_df(spark, rows, REGISTRY.schema)


def create_labelled_examples(
    spark: SparkSession, examples: Mapping[tuple[int, str], Iterable[str]]
) -> DataFrame:
    """Create a labelled table from example texts keyed by ``(label, language)``, assigning ids in input order."""
    rows = (
        (text, label, language)
        for (label, language), texts in examples.items()
        for text in texts
    )
    return create_local_df(
        spark, ((msg_id, *row) for msg_id, row in enumerate(rows)), LABELLED.schema
    )
