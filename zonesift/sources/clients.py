"""Built-in DNS and HTTP clients for the network stages. Any function with the same signature can replace them."""

import time
import urllib.error
import urllib.request
from http.client import HTTPException

from zonesift.operators.network import ServiceFailure

DNS_TIMEOUT_SECONDS = 2
HTTP_TIMEOUT_SECONDS = 5
BODY_DEADLINE_SECONDS = 20


def resolve_with_dnspython(query: dict) -> list[str]:
    """Resolve a DNS query with the system resolver. Requires the optional dnspython package on the executors."""
    import dns.exception
    import dns.resolver

    try:
        answer = dns.resolver.resolve(
            query["qname"], query["qtype"], lifetime=DNS_TIMEOUT_SECONDS
        )
    except dns.resolver.NXDOMAIN as error:
        raise ServiceFailure("nxdomain") from error
    except dns.resolver.NoAnswer as error:
        raise ServiceFailure("noanswer") from error
    except dns.exception.Timeout as error:
        raise ServiceFailure("timeout") from error
    return [record.to_text() for record in answer]


def _open(url: str):
    try:
        return urllib.request.urlopen(url, timeout=HTTP_TIMEOUT_SECONDS)
    except urllib.error.HTTPError as error_response:
        return error_response
    except urllib.error.URLError as error:
        failure_kind = (
            "connect_timeout" if isinstance(error.reason, TimeoutError) else "connect"
        )
        raise ServiceFailure(failure_kind, str(error.reason)) from error


def _read_response_body(response) -> bytes:
    deadline = time.monotonic() + BODY_DEADLINE_SECONDS
    chunks = []
    while chunk := response.read1(1 << 16):
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"the body took more than {BODY_DEADLINE_SECONDS} seconds"
            )
        chunks.append(chunk)
    # The final read() raises if the body is shorter than its declared Content-Length.
    return b"".join([*chunks, response.read()])


def fetch_with_urllib(request: dict) -> tuple[int, str]:
    """Fetch a page, following redirects and verifying certificates. HTTP error responses are returned, not raised."""
    try:
        with _open(request["url"]) as response:
            status = response.status
            charset = response.headers.get_content_charset()
            content = _read_response_body(response)
    except (OSError, HTTPException) as error:
        raise ServiceFailure("request", str(error)) from error
    try:
        return status, content.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return status, content.decode("utf-8", errors="replace")
