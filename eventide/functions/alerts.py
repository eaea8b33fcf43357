"""Alert records built from pattern matches."""

from __future__ import annotations


def failure_message(times: int = 2) -> str:
    """Alert text: 'login anomaly, <times> consecutive failed logins'."""
    return f"登陆异常，连续登陆{times}次错误。"
