SELECT * EXCLUDE (payload), strlen(payload) AS payload_bytes, sha256(payload) AS payload_sha256 FROM match_envelopes
