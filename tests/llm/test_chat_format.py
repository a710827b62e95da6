import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablescope.llm import chat_format
from tablescope.llm.chat_format import CONTROL, Template, TemplateError, escape, fold, parse, read_turns, unescape


@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "|>", "a", "\n"])).map("".join))
def test_escaped_texts_hold_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)
    formatted, spans = Template(chat_format.TURNS).render({"turns": [{"role": "assistant", "text": text}, {"role": text, "text": text}]})
    assert read_turns(formatted) == [("assistant", text), (text, text)]
    assert [unescape(formatted[a:b]) for a, b in spans] == [text]


def test_language():
    source = "{% for x in xs %}{% if x.n > 1 and not x.off %}{{ x.n }}{% elif x['n'] == 1 %}one{% else %}-{% endif %}{% endfor %}{{ name | trim | upper ~ '!' }}"
    assert Template(source).render({"xs": [{"n": 1}, {"n": 2}, {"n": 3, "off": True}], "name": " a "})[0] == "one2-A!"


def test_constants_are_folded():
    assert fold(parse("a{{ 'b' | upper }}{% if 1 == 2 %}x{% else %}c{% endif %}")) == [("show", ("const", "aBc"))]


@pytest.mark.parametrize("source", ["{% if x %}", "{{ x() }}", "{{ x | eval }}", "{% import os %}", "{{ }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_objects_stay_out_of_reach():
    assert Template("{{ x.__class__ }}{{ x.upper }}").render({"x": "a"})[0] == ""


def test_conversations_with_odd_rows(spark):
    # made-up turns: out of order, repeated, null role and text, a tie
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (1, 1, "assistant", "yes"), (2, None, None, "x"), (2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (3, 0, "assistant", None)]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == sha("user\n\nassistant\nyes\nassistant\nyes\n") and got[1].loss_sha256 == sha("yesyes")
    assert got[2].turns_sha256 == sha("\nx\nassistant\na\nassistant\nb\n") and got[2].loss_chars == 2
    assert (got[3].n_turns, got[3].loss_chars) == (1, 0)
