"""Brute-force reference implementations of the ranking metrics, for checking small results."""

from __future__ import annotations

import numpy as np
import pandas as pd


def average_precision(df: pd.DataFrame, score_col: str = "score") -> float:
    labels = df.is_fraud.to_numpy()
    scores = df[score_col].to_numpy()
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def roc_auc(df: pd.DataFrame) -> float:
    negatives = df.score[df.is_fraud == 0].to_numpy()
    concordance = [
        np.mean((s > negatives) + 0.5 * (s == negatives))
        for s in df.score[df.is_fraud == 1]
    ]
    return float(np.mean(concordance))


def f1_at(df: pd.DataFrame, threshold: float, score_col: str = "score") -> float:
    labels = df.is_fraud.to_numpy()
    flagged = df[score_col].to_numpy() >= threshold
    return 2 * labels[flagged].sum() / (flagged.sum() + labels.sum())


def best_f1(df: pd.DataFrame, score_col: str = "score") -> float:
    return max(
        f1_at(df, threshold, score_col) for threshold in df[score_col][df.is_fraud == 1]
    )


def beats_chance_tenfold(df: pd.DataFrame, score_col: str = "score") -> bool:
    return average_precision(df, score_col) >= 10 * df.is_fraud.mean()
