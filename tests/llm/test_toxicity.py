"""The label model on votes drawn from known rates, and the pattern voters."""

import numpy as np

from reviewlens.llm import toxicity


def _draw(seed, rows=4000, toxic_share=0.3, wrong_marks=0.15):
    """Votes of independent voters with known firing rates, the truth, and marks that are partly wrong."""
    rng = np.random.default_rng(seed)
    truth = rng.random(rows) < toxic_share
    rates = np.array([[0.6, 0.05], [0.5, 0.1], [0.7, 0.2], [0.4, 0.02], [0.3, 0.3], [0.5, 0.05]])
    votes = rng.random((rows, len(rates))) < np.where(truth[:, None], rates[:, 0], rates[:, 1])
    return votes, truth, truth ^ (rng.random(rows) < wrong_marks)


def test_posteriors_correct_wrong_marks():
    votes, truth, marks = _draw(1)
    posterior = toxicity.label_model(votes, marks)
    assert ((posterior > 0.5) == truth).mean() > 0.9 > (marks == truth).mean()
    wrong = marks != truth
    assert ((posterior > 0.5) == truth)[wrong].mean() > 0.85  # the votes decide, not the mark


def test_equal_votes_get_equal_posteriors_whatever_the_mark():
    votes, _, marks = _draw(2)
    posterior = toxicity.label_model(votes, marks)
    seen = {}
    for row, p in zip(map(tuple, votes), posterior):
        assert abs(seen.setdefault(row, p) - p) < 1e-9


def test_copies_of_a_voter_count_about_once():
    votes, _, marks = _draw(3, wrong_marks=0)  # wrong marks would correlate all voters
    alone = toxicity.label_model(votes, marks)
    copied = toxicity.label_model(np.hstack([votes] + [votes[:, :1]] * 20), marks)
    only_first = (votes[:, 0]) & (votes[:, 1:].sum(axis=1) == 0)
    assert only_first.any() and np.abs(alone - copied)[only_first].max() < 0.1


def test_pattern_voters():
    fired = toxicity.Voters(sorted([*toxicity.INSULTS, *toxicity.PATTERNS])).fired
    # Made-up abuse, for the test only.
    told = {
        "You are such a moron": {"/insulted reader"},
        "What a stupid, worthless plan": {"/insults in a row"},
        "an id**t wrote this": {"/masked letters"},
        "l o s e r": {"/letters apart"},
        "GET OUT OF HERE NOW ALL THE REST": {"/shouted words"},
        "Enough!!": {"/exclamations"},
        "You are kind. The plan works; see page 12.": set(),
    }
    for text, patterns in told.items():
        assert {n for n in fired(text) if n.startswith("/")} == patterns, text
    assert fired(None) == fired("") == []
