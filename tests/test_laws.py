"""Invariances the jobs promise: case and white space of labels do not matter."""

from pyspark.sql import functions as F

from hearth.plans.agents import normalize_agent_attributes
from hearth.plans.deals import payment_value_counts
from hearth.plans.inquiries import inquiry_message_word_counts
from hearth.sources import load


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_message_case_does_not_matter(spark, odd):
    inquiries = load(spark, odd, "inquiries")
    shouted = inquiries.withColumn("message", F.upper("message"))
    assert _rows(inquiry_message_word_counts(inquiries)) == _rows(inquiry_message_word_counts(shouted))


def test_payment_case_and_padding_do_not_matter(spark, odd):
    deals = load(spark, odd, "deals")
    messy = deals.withColumn("payment", F.concat(F.lit(" \t"), F.upper("payment"), F.lit("  ")))
    assert _rows(payment_value_counts(deals)) == _rows(payment_value_counts(messy))


def test_agency_variants_share_a_key(spark, odd):
    agents = load(spark, odd, "agents")
    messy = agents.withColumn("agency", F.concat(F.lit("  "), F.regexp_replace(F.upper("agency"), " ", "   "), F.lit("\t")))
    a = {r.agent_id: r.agency_key for r in normalize_agent_attributes(agents).collect()}
    b = {r.agent_id: r.agency_key for r in normalize_agent_attributes(messy).collect()}
    assert a == b
