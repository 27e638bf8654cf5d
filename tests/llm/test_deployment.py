"""Test the corpus operators' deployment requirements and their isolation from the rest of the library."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from pyspark import cloudpickle

import luresift
from luresift.llm import (
    embedding_dedup,
    lm_scoring,
    packing,
    quality,
    repair_plans,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)


def test_executor_code_runs_without_package_installed(codec):
    executor_objects = [
        codec,
        quality.RULES,
        embedding_dedup._compare_tile,
        lm_scoring._score_block,
        packing._pack_texts,
        repair_plans.RepairPlanner,
        simhash._spanning_links,
        substring_dedup._PassageSearch,
        toxicity.ToxicityModel,
        warc._ArchiveWriter,
    ]
    script = """
import pickle, sys, pyarrow
sys.modules["luresift"] = None
codec, *_ = pickle.load(sys.stdin.buffer)
assert codec.decode(codec.encode(pyarrow.array(["it's here"]))).to_pylist() == ["it's here"]
"""
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
        timeout=120,
    )


def test_other_modules_do_not_depend_on_llm_package():
    root = Path(luresift.__file__).parent
    non_llm_paths = [
        path for path in root.rglob("*.py") if not path.is_relative_to(root / "llm")
    ]
    assert [
        path.name
        for path in non_llm_paths
        if "luresift.llm" in path.read_text(encoding="utf-8")
    ] == []
