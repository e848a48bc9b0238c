"""Row-level reference implementations of algorithms that the library runs on aggregated data."""

import hashlib
import math

import numpy as np


def lowess(points):
    """Return the LOWESS fit at each distinct x of (x, y) pairs (span 2/3, 3 robust iterations)."""
    x, y = np.array(points, dtype=float).T
    k = max(1, 2 * len(x) // 3)
    robust_weights, fitted = np.ones(len(x)), {}
    for _ in range(4):
        for x0 in set(x):
            distances = np.abs(x - x0)
            h = np.sort(distances)[k - 1]
            tricube_weights = [
                1 if d == 0 else (1 - (d / h) ** 3) ** 3 if d < h else 0
                for d in distances
            ]
            weights = robust_weights * tricube_weights
            support = set(x[weights > 0])
            if len(support) > 1:
                fitted[x0] = np.polyfit(x - x0, y, 1, w=np.sqrt(weights))[1]
            elif support:
                fitted[x0] = np.average(y, weights=weights)
        residuals = np.abs(y - [fitted[x0] for x0 in x])
        median = np.median(residuals)
        if median < 1e-9:
            break
        robust_weights = (1 - np.minimum(residuals / (6 * median), 1) ** 2) ** 2
    return fitted


def select_holdout_ids(ids, percent):
    """Return the given percentage of IDs, rounded up, with the lowest seeded hashes."""
    ranked = sorted(ids, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest())
    return set(ranked[: math.ceil(len(ranked) * percent / 100)])


def fit_predict_logistic(x_train, y_train, x_test):
    """Fit ridge logistic regression with Newton's method and return test set probabilities."""
    x = _with_intercept(x_train)
    penalty = _build_ridge_penalty(x_train)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x.T * p * (1 - p)) @ x + penalty
        w -= np.linalg.solve(hessian, x.T @ (p - y_train) + penalty @ w)
    return 1 / (1 + np.exp(-_with_intercept(x_test) @ w))


def fit_predict_softmax(x_train, y_train, x_test):
    """Fit ridge softmax regression with damped Newton steps and return test set predictions."""
    classes, class_indices = np.unique(y_train, return_inverse=True)
    x = _with_intercept(x_train)
    penalty = _build_ridge_penalty(x_train)
    identity = np.eye(len(classes))
    w = np.zeros((len(classes), x.shape[1]))
    for _ in range(80):
        logits = x @ w.T
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        gradient = (p - identity[class_indices]).T @ x + w @ penalty
        curvature = p[:, :, None] * (identity - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", curvature, x, x, optimize=True)
        hessian = hessian.reshape(w.size, w.size) + np.kron(identity, penalty)
        w -= 0.3 * np.linalg.lstsq(hessian, gradient.ravel())[0].reshape(w.shape)
    assert np.abs(gradient).max() < 1e-2
    return classes[(_with_intercept(x_test) @ w.T).argmax(1)]


def weighted_f1(y_true, y_pred):
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    total = 0.0
    for label in set(y_true):
        actual = y_true == label
        predicted = y_pred == label
        total += (
            actual.sum()
            * 2
            * (actual & predicted).sum()
            / (actual.sum() + predicted.sum())
        )
    return total / len(y_true)


def _with_intercept(features):
    return np.column_stack([np.asarray(features, dtype=float), np.ones(len(features))])


def _build_ridge_penalty(features):
    return np.diag([1.0] * features.shape[1] + [0.0])
