"""Registry of the jobs that read a folder of museum tables.

Maps each job name to its ``run_<job>(spark, folder)`` function, for the
command line (``python -m vitrina``) and for tooling that lists the jobs.
Jobs whose runner writes outputs are marked in ``WRITING_JOBS``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans import (audits, catalogue, events, forecast, history, ingest, intake, maintenance, movements, placements,
                           revenue, rules, staff, ticket_store, tickets)
from vitrina.streaming import events as event_streams
from vitrina.streaming import tickets as ticket_streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = {
    revenue: ["ticket_revenue", "revenue_by_period", "annual_visits", "top_museums_by_visits",
              "revenue_running_total", "revenue_year_over_year", "daily_ticket_sales",
              "ticket_type_mix", "busiest_day_per_museum", "hourly_visit_profile", "museum_overview"],
    catalogue: ["artist_card", "artwork_history", "featured_itinerary", "artwork_current_card",
                "room_tour", "current_featured", "artist_age_at_death", "collection_itinerary"],
    movements: ["rooms_with_several_featured", "artwork_transfer_flows", "artwork_value_changes",
                "acquisitions_per_year", "acquisition_mix", "staff_movement_load",
                "current_movement_per_artwork", "movements_as_of", "room_occupancy_as_of",
                "artwork_stay_lengths", "collection_value_by_museum", "artist_portfolio",
                "artworks_without_artist", "artists_without_artworks", "artist_museum_presence"],
    rules: ["check_event_date_order", "check_movement_date_order", "check_artist_lifespan",
            "check_monotonic_start", "check_duplicate_artwork_names", "check_closed_position",
            "check_reused_movement_id"],
    audits: ["audit_required_fields", "audit_domains", "audit_primary_keys", "audit_foreign_keys"],
    tickets: ["issue_tickets", "ticket_rejections_summary", "ticket_price_audit",
              "price_coverage_gaps", "weekly_opening_hours", "museum_closure_days"],
    events: ["register_events", "event_overlap_pairs", "event_overlap_counts",
             "event_attendance_monthly", "events_during_closures", "reschedule_events",
             "newest_artwork_at_events"],
    staff: ["staff_turnover_band", "staff_by_org_unit"],
    forecast: ["visits_forecast"],
    intake: ["register_org_units", "register_site_units", "append_stints", "onboard_employees",
             "register_collections"],
    placements: ["register_movements"],
    maintenance: ["register_maintenance", "overdue_maintenance", "maintenance_compliance"],
    history: ["close_previous_periods", "renumber_positions", "consecutive_position_runs"],
    ingest: ["load_museum_tables"],
    ticket_store: ["merge_ticket_log"],
    ticket_streams: ["issue_tickets_stream", "late_ticket_detection", "live_daily_revenue_stream"],
    event_streams: ["register_events_stream"],
}

JOBS: dict[str, Job] = {name: getattr(mod, f"run_{name}") for mod, names in _MODULES.items()
                        for name in names}

WRITING_JOBS = frozenset({
    "issue_tickets", "register_events", "close_previous_periods", "renumber_positions",
    "load_museum_tables", "merge_ticket_log", "issue_tickets_stream", "late_ticket_detection",
    "live_daily_revenue_stream", "register_events_stream", "register_org_units", "register_site_units",
    "append_stints", "onboard_employees", "register_collections", "register_maintenance",
    "register_movements", "reschedule_events",
})
