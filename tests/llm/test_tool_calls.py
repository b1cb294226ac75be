import json

from clickframe.llm import tool_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after string, level int"
RESULTS = "conv_id long, turn long, call_id string, content string"
SCHEMAS = "name string, parameters map<string,string>, required array<string>"


def linked(spark, calls, results=(), schemas=(("add", {"a": "number", "b": "integer"}, ["a"]),)):
    frames = (spark.createDataFrame([(*c, 9) for c in calls], CALLS), spark.createDataFrame(list(results), RESULTS),
              spark.createDataFrame(list(schemas), SCHEMAS))
    return {(r.conv_id, r.call_id): r for r in tool_calls.link(*frames).collect()}


def test_arguments_are_checked_and_written_in_one_form(spark):
    # Calls made up for the test.
    texts = {"good": '{ "b": 2, "a": 1.5 }', "type": '{"a": "1", "b": 2.5}', "extra": '{"a": 1, "c": null}',
             "none": "{}", "list": "[1]", "broken": '{"a":', "null": None}
    rows = linked(spark, [(1, 0, k, "add", v, None) for k, v in texts.items()] + [(1, 0, "other", "sub", "{}", None)],
                  [(1, 5, k, "late") for k in texts] + [(1, 4, "good", 'ear"ly')])
    assert rows[1, "good"].json == '{"arguments":{"a":1.5,"b":2},"call_id":"good","name":"add","result":"ear\\"ly"}'
    assert {k[1]: r.problems for k, r in rows.items()} == {
        "good": [], "type": ["wrong type of a", "wrong type of b"], "extra": ["unexpected c"], "none": ["missing a"],
        "list": ["arguments are no object"], "broken": ["arguments are no object"], "null": ["arguments are no object"],
        "other": ["no result", "unknown tool"]}
    assert json.loads(rows[1, "broken"].json)["arguments"] == '{"a":'


def test_equal_numbers_are_written_alike(spark):
    # Numbers and strings made up for the test; the first of each line is the expected form.
    equal = [["100", "1e2", "100.0", "1E+2", "100.00"], ["0", "-0", "0.0", "-0e5"], ["1.5", "1.50", "15e-1"], ["-20000000", "-2e7"],
             ["1.0E-12", "1e-12", "0.000000000001"], ["12345678901234567891"], ["1.0E300", "1e300"], ["0.12345678901"],
             ['"1.50 \\\\\\" 1e2"'], ['[1,{"a-0.50":2}]', '[1.0,{"a-0.50":2.0}]']]
    rows = linked(spark, [(i, 0, str(j), "add", f'{{"a": {text}}}', None) for i, texts in enumerate(equal) for j, text in enumerate(texts)])
    assert {k: r.json.split(',"call_id"')[0] for k, r in rows.items()} == {
        (i, str(j)): f'{{"arguments":{{"a":{texts[0]}}}' for i, texts in enumerate(equal) for j in range(len(texts))}


def test_long_texts_and_hash_joins(spark):
    text = json.dumps({"a": 1.0, "c": 'x"\\-0.5 ' * 200_000})
    assert json.loads(linked(spark, [(1, 0, "long", "add", text, None)])[1, "long"].json)["arguments"] == json.loads(text)
    calls = spark.createDataFrame([(1, 0, "x", "add", "{}", None, 9)], CALLS)
    found = tool_calls.link(calls, spark.createDataFrame([(1, 1, "x", "ok")], RESULTS), spark.createDataFrame([], SCHEMAS))
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_levels_follow_what_calls_need(spark):
    chain = [(1, 50 - i, str(i), "add", "{}", str(i - 1) if i else None) for i in range(21)]
    odd = [(2, 0, "x", "add", "{}", "y"), (2, 0, "y", "add", "{}", "x"), (2, 0, "z", "add", "{}", "x"),
           (2, 0, "self", "add", "{}", "self"), (2, 0, "lost", "add", "{}", "0"), (None, 0, "x", "add", "{}", "y"),
           (2, 0, None, "add", "{}", "x"), (2, 1, "on lost", "add", "{}", "lost")]
    rows = linked(spark, chain + odd)
    assert [rows[1, str(i)].level for i in range(21)] == list(range(21))
    assert {k: r.level for k, r in rows.items() if k[0] != 1} == {
        (2, "x"): None, (2, "y"): None, (2, "z"): None, (2, "self"): None, (2, "lost"): 0, (None, "x"): 0, (2, None): 0,
        (2, "on lost"): 1}


def test_empty_and_repeated_calls(spark):
    assert linked(spark, []) == {}
    calls = spark.createDataFrame([(1, 0, "x", "add", "{}", None, 9)] * 3, CALLS)
    results = spark.createDataFrame([(1, 1, "x", "ok")] * 2, RESULTS)
    assert tool_calls.link(calls, results, spark.createDataFrame([], SCHEMAS)).count() == 3
