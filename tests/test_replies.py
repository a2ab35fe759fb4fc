"""Reply parsers on replies with known results."""

from __future__ import annotations

from comanda.operators import replies


def test_hand_made_replies(spark):
    from comanda.sources.tables import Tables, frame
    # Made-up model replies for the test, with fences, a cut-off object and bullets.
    rows = [
        {"reply_id": 1, "kind": "insight",
         "text": '```json\n{"summary": "ok", "improvements": ["a"]}\n```'},
        {"reply_id": 2, "kind": "insight", "text": '{"summary": "cut'},
        {"reply_id": 3, "kind": "insight", "text": "- um\n* dois\n2. três\n\n"},
        {"reply_id": 4, "kind": "anomaly",
         "text": "Resumo: x\nQUEDA SEMANAL: detectada\nqueda_semanal: NÃO DETECTADA"},
    ]
    t = Tables.from_frames(spark, model_replies=frame(spark, "model_replies", rows))
    ins = {r["reply_id"]: r for r in replies.parse_insight_replies(spark, t).collect()}
    assert ins[1]["parsed"] and ins[1]["summary"] == "ok" and ins[1]["improvements"] == ["a"]
    assert not ins[2]["parsed"] and ins[2]["summary"] == '{"summary": "cut'
    assert ins[3]["bullets"] == ["um", "* dois", "três"]
    an = replies.parse_anomaly_replies(spark, t).first()
    assert an["queda_semanal"] == "NÃO DETECTADA" and an["anomalies_found"] == 1


def test_malformed_objects_keep_their_text(spark):
    from comanda.sources.tables import Tables, frame
    # Made-up model replies for the test: none is one valid JSON object.
    texts = ["{'summary': 'single quotes'}", '{"summary": "a"} and {"more": 1}', '{"summary": "raw\nbreak"}', "[1]", None]
    rows = [{"reply_id": i, "kind": "insight", "text": text} for i, text in enumerate(texts)]
    t = Tables.from_frames(spark, model_replies=frame(spark, "model_replies", rows))
    got = {r.reply_id: (r.parsed, r.summary) for r in replies.parse_insight_replies(spark, t).collect()}
    assert got == {i: (False, text) for i, text in enumerate(texts)}
