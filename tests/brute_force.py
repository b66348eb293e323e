"""Naive single-machine reference implementations used to verify the library's results."""

import hashlib
import math
import unicodedata

import numpy as np
import regex

TOKEN_PATTERN = regex.compile(r"[\p{L}\p{N}]+")


def fold(text: str) -> str:
    return text.translate({ord("I"): "ı", ord("İ"): "i"}).casefold()


def without_marks(text: str) -> str:
    combining_marks = filter(unicodedata.combining, set(text))
    return text.translate(dict.fromkeys(map(ord, combining_marks)))


def build_lexicon(entries) -> dict[str, str]:
    valid_entries = sorted(
        (entry for entry in entries if None not in entry), key=lambda entry: entry[1]
    )
    return {fold(variant): standard for variant, standard in reversed(valid_entries)}


def apply_lexicon(text: str, lexicon: dict[str, str]) -> tuple[str, int]:
    replaced = TOKEN_PATTERN.sub(
        lambda match: lexicon.get(fold(match[0]), match[0]), text
    )
    return replaced, sum(
        fold(token) in lexicon for token in TOKEN_PATTERN.findall(text)
    )


def normalize(text: str, lexicon: dict[str, str]) -> str:
    nfkc_text = unicodedata.normalize("NFKC", " ".join(text.split()))
    return fold(apply_lexicon(without_marks(nfkc_text), lexicon)[0])


def positions(text: str) -> list[int]:
    digests = (
        hashlib.md5(token.encode()).hexdigest() for token in TOKEN_PATTERN.findall(text)
    )
    return sorted({int(digest[:8], 16) % 768 for digest in digests})


def probability(text: str, intercept: float, coefficients) -> float:
    margin = intercept + sum(coefficients[index] for index in positions(text))
    return math.exp(-np.logaddexp(0, -margin))


def auc(labelled_scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels, scores = np.array(list(labelled_scores)).T
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def objective(features, labels, reg_param, intercept, coefficients) -> float:
    margins = intercept + features @ coefficients
    penalty = reg_param / 2 * np.sum((coefficients * features.std(axis=0, ddof=1)) ** 2)
    return float(np.mean(np.logaddexp(0, margins) - labels * margins) + penalty)


def newton_fit(features, labels, reg_param) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimize `objective`, using Newton's method."""
    variance = features.var(axis=0, ddof=1)
    design_matrix = np.column_stack([np.ones(len(labels)), features[:, variance > 0]])
    penalty = reg_param * np.append(0, variance[variance > 0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(15):
        predicted = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (predicted - labels) / len(labels) + penalty * weights
        )
        hessian = (
            (design_matrix.T * (predicted * (1 - predicted)))
            @ design_matrix
            / len(labels)
        )
        weights -= np.linalg.solve(hessian + np.diag(penalty), gradient)
    coefficients = np.zeros(features.shape[1])
    coefficients[variance > 0] = weights[1:]
    return weights[0], coefficients
