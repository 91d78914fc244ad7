"""Golden dataset: six small synthetic CSV exports whose expected tables were computed by hand."""

from pathlib import Path

from bannerlake.tables import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    IMPRESSIONS,
    INSTALLS,
    USERS,
    Table,
)

EXPORTS = {
    IMPRESSIONS: """\
banner_id;campaign_id;user_id;timestamp;placement (сайт/приложение/соцсеть);device_type;os;geo;is_clicked (0/1)
B1;C1;U1;2024-03-01 10:00:00;сайт;phone;iOS;Москва;0
B1;C1;U1;2024-03-01 10:00:00;сайт;phone;iOS;Москва;0
B1;C1;U2;2024-03-01 10:05:00;приложение;phone;Android;Казань;1
B2;C1;U3;2024-05-01 09:00:00;соцсеть;desktop;Linux;Омск;1.0
B1;C1;;2024-03-01 11:00:00;сайт;phone;iOS;Москва;1
B2;C2;U1;n/a;сайт;phone;iOS;Москва;
B2;C2;U1;01.03.2024 10:00;сайт;phone;iOS;Москва;yes
B3;C4;U2;2024-03-02 08:00:00;сайт;phone;Android;Казань;1
B3;C9;U3;2024-03-02 08:30:00;сайт;desktop;Linux;Омск;0
B3;C5;U1;2024-03-03 12:00:00;сайт;phone;iOS;Москва;0
B3;C5;U1;2024-03-03T12:00:00;сайт;phone;iOS;Москва;1
B3;C5;U2;2024-03-03 12:01:00;сайт;phone;Android;Казань;1
""",
    INSTALLS: """\
user_id;install_timestamp;source (баннер / органика / другое)
U1;2024-03-01 10:10:00;баннер
U1;2024-03-01 10:10:00;баннер
"";2024-03-01 10:20:00;органика
U2;2024-02-30;другое
""",
    ACTIONS: """\
user_id;session_start;actions (регистрация, первый заказ и т.д.)
U1;2024-03-01T13:15:00+03:00;"регистрация; первый заказ"
;2024-03-01 10:30:00;регистрация
U2;2024-03-02
""",
    BANNERS: """\
banner_id;creative_type (статика/видео/анимация);message (сообщение на баннере);size;target_audience_segment
B1;статика;"Тариф ""Старт"";
вторая строка";300x250;youth
B2;видео;Offer B;728x90;family
B2;видео;Offer A;728x90;family
B3;анимация;;320x50;business
""",
    CAMPAIGNS: """\
campaign_id;daily_budget;start_date;end_date
C1;1000,50;01.03.2024;31.03.2024
C1;1000,50;01.03.2024;31.03.2024
C2;200;01.03.2024;31.02.2024
C3;300.00;2024-03-01;
C4;1 500,50;01.03.2024;31.03.2024
C5;2,01;01.03.2024;31.03.2024
""",
    USERS: """\
User_id;segment;tariff;date_create;date_end
U1;youth;basic;2023-01-15 18:45:00;
U2;family;plus;2023-06-01;2024-06-01 00:00:00
U3;business;pro;15.01.2023;
;youth;basic;2023-01-01;
""",
}


def write_exports(directory: Path, extra_lines: dict[Table, str] | None = None) -> str:
    """Write the six CSV exports, appending any `extra_lines` given for each table."""
    directory.mkdir(parents=True, exist_ok=True)
    for table, text in EXPORTS.items():
        (directory / table.file_name).write_text(
            text + (extra_lines or {}).get(table, ""), "utf-8"
        )
    return str(directory)
