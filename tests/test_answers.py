from tablelens.operators.prompts import complete_prompts

RISK = ("risk", "issue", "problem", "quality", "风险", "问题", "质量")


def test_model_answers_fall_back_per_row(spark):
    from tablelens.operators.prompts import model_answers

    def stand_in(system, user):        # a made-up model that fails on one prompt
        if "boom" in user:
            raise RuntimeError("model unavailable")
        return "model says: " + user

    local = spark.createDataFrame([(1, "local one"), (2, "local two")], "question_id long, answer string")
    prompts = spark.createDataFrame([(1, "s", "fine"), (2, "s", "boom")], "question_id long, system string, user string")
    got = {r.question_id: (r.mode, r.answer, r.error is None) for r in model_answers(local, prompts, stand_in).collect()}
    assert got == {1: ("llm", "model says: fine", True), 2: ("local_fallback", "local two", False)}
    none = {r.question_id: (r.mode, r.answer) for r in model_answers(local, prompts, None).collect()}
    assert none == {1: ("local", "local one"), 2: ("local", "local two")}


def test_model_commentary_reaches_the_report(spark):
    from tablelens.operators.prompts import model_insight_text
    from tablelens.operators.rowsets import from_dataframe
    from tablelens.plans.workflow import Analysis
    df = spark.createDataFrame([(i, i % 3, float(i)) for i in range(40)], "_ord long, churn long, fee double")
    a = Analysis(from_dataframe(df, "t"))
    text = model_insight_text(a, lambda system, user: "Commentary made up for the test.")
    assert [r.mode for r in text.collect()] == ["llm"]
    md = a.reports(model_text=text.select("dataset_id", "text")).collect()[0].markdown
    assert "Commentary made up for the test." in md


def test_each_prompt_is_sent_once_however_often_replies_are_read(spark, scratch):
    def model(system, user):
        with open(f"{scratch}/calls", "a") as calls:
            calls.write(f"{user}\n")
        return user.upper()

    table = spark.createDataFrame([(i, "", f"question {i}", "") for i in range(20)], "prompt_id long, system string, user string, fallback string")
    replies = complete_prompts(table, model)
    assert replies.count() == 20 and replies.join(replies.withColumnRenamed("reply", "again"), "prompt_id").where("reply = again").count() == 20
    with open(f"{scratch}/calls") as calls:
        assert sorted(calls) == sorted(f"question {i}\n" for i in range(20))
