"""Check that native operators use only built-in DataFrame functions, so they run on executors without Python."""

import re

import pytest

from larkspur.llm.licenses import find_licenses
from larkspur.llm.mixing import MixConfig, mix
from larkspur.llm.quality import keep_quality
from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan

OPERATORS = {
    "licenses": find_licenses,
    "mixing": lambda docs: mix(docs, MixConfig((2, 1))),
    "quality": keep_quality,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_does_not_use_python_arrow_or_rdds(spark, monkeypatch, operator):
    docs = documents(
        spark, [(i, generate_text(i, 30), "en", "ab"[i % 2]) for i in range(20)]
    )
    dataframe_cls, plans = type(docs), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    for name in ("rdd", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls,
            name,
            property(lambda _, name=name: pytest.fail(f"{name} was used")),
        )
    result = operator(docs)
    assert result.collect()
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(result)])
    )
