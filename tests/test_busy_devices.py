from coldtrail.plans import health, reports


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_the_newest_reading_of_a_device_meets_the_registry(spark, tiny):
    latest = plan(reports.latest_device_state(spark, tiny))
    assert latest.index("Join") < latest.index("max_by")          # the plan's top comes first
    assert "raw_payload" not in plan(reports.device_state_ttl(spark, tiny)).split("min_by")[0]


def test_excursions_parse_the_messages_once(spark, tiny):
    assert "from_json" not in plan(reports.breach_episodes(spark, tiny))


def test_only_the_newest_reading_of_a_device_and_batch_meets_the_registry(spark, tiny):
    latency = plan(health.state_latency(spark, tiny))
    assert latency.index("Join") < latency.index("max_by")


def test_only_the_state_of_a_device_that_has_not_expired_meets_the_registry(spark, tiny):
    present = plan(reports.device_state_ttl(spark, tiny))
    assert present.index("Join") < present.index("max_by")


def test_active_breaches_do_not_carry_whole_readings(spark, tiny):
    assert "raw_payload" not in plan(reports.active_breaches(spark, tiny)).split("min_by")[0]
