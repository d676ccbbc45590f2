SELECT * FROM @dedupe_episodes@
