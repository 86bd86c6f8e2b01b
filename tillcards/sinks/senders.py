"""Senders for `dispatch`, written as closures so executors do not need this package installed."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from urllib import request

from tillcards.functions.codes import PHONE_DIGITS

# Called on executors, from multiple threads, with a message's JSON payload and ID. Raises if
# delivery fails. A sender should fetch its own credentials and keep them out of its
# error messages.
Sender = Callable[[str, str], None]

API_KEY_VARIABLE = "TILLCARDS_API_KEY"


def make_gateway_sender(url: str, timeout_seconds: float = 30) -> Sender:
    """Create a sender that posts each message to a messaging gateway and raises on HTTP errors.

    The API key is read from `TILLCARDS_API_KEY` in each executor's environment, so it never appears
    in a table, query plan or serialized task.
    """
    if not url.startswith("https://"):
        raise ValueError(
            "The gateway's address must start with https://, since it gets the key"
        )

    def post_message(payload: str, message_id: str) -> None:
        body = json.dumps(
            json.loads(payload) | {"apiKey": os.environ[API_KEY_VARIABLE]}
        )
        headers = {"Content-Type": "application/json", "Idempotency-Key": message_id}
        http_request = request.Request(url, body.encode(), headers)
        request.urlopen(http_request, timeout=timeout_seconds).close()

    return post_message


def make_dry_run_sender(fallback_phone: str) -> Sender:
    """Create an offline sender that rejects messages to a fallback or malformed phone number."""

    def validate_destination(payload: str, message_id: str) -> None:
        destination = json.loads(payload)["destination"]
        if destination == fallback_phone:
            raise ValueError("the recipient has no phone of their own")
        if not re.fullmatch(f"[0-9]{{{PHONE_DIGITS}}}", destination):
            raise ValueError(f"the destination does not have {PHONE_DIGITS} digits")

    return validate_destination
