"""HTTP client with retries, for use on executors."""

import sys
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel status for a request that received no HTTP response.
NO_RESPONSE_STATUS = 0

# Reserved URL characters to leave unescaped. Others, such as spaces and accented letters, are percent-encoded.
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class HttpClient:
    """HTTP client that retries transient failures. ``pauses`` holds the backoff before each retry, in seconds."""

    pauses: tuple[float, ...] = (2, 8)
    timeout_seconds: float = 60
    open_url: Callable = urlopen

    def get(self, url: str) -> tuple[int, bytes | None]:
        """Return the status and body of the final attempt. The body is ``None`` on failure."""
        # URLs come from untrusted pages, so allow only HTTP(S) to prevent access to the executor's local files.
        if not url.lower().startswith(("http://", "https://")):
            return NO_RESPONSE_STATUS, None
        status, body = self._attempt(url)
        for delay in self.pauses:
            if (
                status in (NO_RESPONSE_STATUS, HTTPStatus.TOO_MANY_REQUESTS)
                or status >= HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                time.sleep(delay)
                status, body = self._attempt(url)
        return status, body

    def _attempt(self, url: str) -> tuple[int, bytes | None]:
        try:
            with self.open_url(
                quote(url, safe=_URL_SAFE_CHARS), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return NO_RESPONSE_STATUS, None
