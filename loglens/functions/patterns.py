"""Line patterns, detection signatures and lookup values.

All regular expressions are written for both Java (Spark) and RE2 semantics,
so the same text can be used in Spark SQL and in other SQL engines.
"""

# A zone-less 'yyyy-MM-dd HH:mm:ss' text, the only accepted time shape.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# SSH login line: date time, '<prog>[<pid>]:', Failed|Accepted, method, 'for',
# optional 'invalid user ', user, 'from' address, 'port' digits; anything may follow.
# Groups: 1 timestamp, 2 status, 3 username, 4 address, 5 port.
AUTH_LINE = (
    r"^(\S+ \S+) \S*\[\d+\]: (Failed|Accepted) \S+ for (?:invalid user )?(\S+)"
    r" from (\S+) port (\d+)"
)

# Firewall line, matched as a whole; trailing spaces or CR allowed.
# Groups: 1 timestamp, 2 action, 3 protocol, 4 source, 5 destination, 6 port.
FIREWALL_LINE = (
    r"^(\S+ \S+) FIREWALL (\w+) (\w+) (\S+):\d+ -> (\S+):(\d+)[ \t\r\n\f]*\z"
)

# Web access line (common-log shape with a quoted referrer and agent).
# The path is the shortest text that lets the rest match.
# Groups: 1 client, 2 time, 3 method, 4 path, 5 status, 6 size, 7 agent.
WEB_LINE = (
    r"(?s)^(\S+) \S+ \S+ \[([^\]]*)\] \"([A-Z]+) (.*?) HTTP/[0-9.]+\" (\d{3})"
    r" (\d+|-) \"[^\"]*\" \"([^\"]*)\"[ \t\r\n\f]*\z"
)

# Token presets for scanning raw authentication lines (group 1 is the token).
# An IPv4 token is four runs of 1-3 digits joined by dots, with no letter,
# digit or underscore directly before or after it (Java look-arounds).
TOKEN_PATTERNS = {
    "status": r"(Failed|Accepted)",
    "ipv4": r"(?<![0-9A-Za-z_])([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9A-Za-z_])",
    "username": r"for (?:invalid user )?(\S+)",
    "port": r"port ([0-9]+)",
}

# SQL-injection signatures looked for in the lower-cased request path.
SQL_INJECTION_SIGNATURES = ("'", "or 1=1", "union", "select", "drop", "--")

# Signatures looked for in the lower-cased whole raw web line (no '--').
SQL_INJECTION_LINE_SIGNATURES = ("'", "or 1=1", "union", "select", "drop")

# Signatures of each kind of web attack, looked for in the request path as written and decoded.
WEB_ATTACK_SIGNATURES = {
    "sql_injection": SQL_INJECTION_SIGNATURES,
    "path_traversal": ("../", "..\\"),
    "cross_site_scripting": ("<script", "javascript:"),
}

# Attack tools recognised in the lower-cased user agent.
ATTACK_TOOLS = ("sqlmap", "nikto", "nmap", "masscan")

# Meanings of the five HTTP status codes the reports name.
STATUS_MEANINGS = {
    200: "OK (Success)",
    304: "Not Modified",
    403: "Forbidden (Access Denied)",
    404: "Not Found",
    500: "Internal Server Error",
}

# Well-known service ports, used when no port lookup table is supplied.
SERVICE_PORTS = {
    21: "FTP",
    22: "SSH",
    25: "SMTP",
    53: "DNS",
    80: "HTTP",
    110: "POP3",
    143: "IMAP",
    443: "HTTPS",
    445: "SMB",
    3306: "MySQL",
    3389: "RDP",
    8080: "HTTP-ALT",
}
