"""Sources and sinks: table scans, recorded API pages, CSV exports, dated snapshots, raw loads."""
