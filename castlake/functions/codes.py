"""Code tables and business constants of the warehouse.

All of them are plain data so a caller can pass a different table to the
functions that use them.
"""

from __future__ import annotations

# Client name of a comment (``comment_audit.device``) to platform code.
COMMENT_DEVICE_CODES = {
    "pcweb": "2",
    "phone": "13",
    "pcclient": "8",
    "live-app": "14",
    "tv_live": "14",
}

# Client name of a gift event (``gift_events.invokerSource``) to platform code.
GIFT_SOURCE_CODES = {
    "pcweb": "2",
    "phone": "13",
    "pcclient": "8",
    "zbapp": "14",
    "tvapp": "15",
}

# Second segment of an app version string (``app-platform-version``) to code.
APP_PLATFORM_CODES = {
    "aphone": "9",
    "iphone": "12",
    "ipad": "11",
}

# Payment platform id to platform code; orders of other platforms are skipped.
PAYMENT_PLATFORM_CODES = {
    "1030": "15",
    "1036": "15",
    "110": "1",
    "103": "1",
    "1032": "14",
}

# Order status of a settled payment.
SETTLED_STATUS = "3"

# Platform code stamped on every row of the live app's hourly fact.
LIVE_APP_CODE = "14"

# Maximum text length of each output column, per fact table. Longer rows
# are set aside as rejects with reason ``length``.
PLAY_LIMITS = {"bid": 5, "activityId": 11, "sourceId": 11, "did": 50, "uuid": 50,
               "act": 20, "ip": 30, "aver": 50}
COMMENT_LIMITS = {"bid": 5, "activityId": 50, "channelId": 50, "uuid": 50,
                  "barrage": 255, "ip": 20}
GIFT_LIMITS = {"bid": 5, "mode": 5, "from_uuid": 50, "to_uuid": 50, "gid": 5, "ip": 20}
PAYMENT_LIMITS = {"product_id": 10, "title": 100, "uuid": 50}
LIVE_VIEW_LIMITS = {"uuid": 50, "vid": 11, "liveid": 50, "did": 50}
PROFILE_LIMITS = {"birthday": 50, "sex": 10, "province": 50, "city": 50, "nickname": 50,
                  "mobile": 20, "isVip": 10, "vipExpiretime": 50}

# Profile fields taken from a profile-service reply, in output order.
PROFILE_FIELDS = ["birthday", "sex", "province", "city", "nickname", "mobile", "isVip",
                  "vipExpiretime"]
# Birthday the profile service sends for "unknown".
UNKNOWN_BIRTHDAY = "1970-01-01"

# Play act that marks a playback start.
PLAY_START_ACT = "aplay"

# Page graph vocabulary.
PAGE_PART_SEPARATOR = "||"
APP_LAUNCH_PAGE = "启动app"        # page type of an empty page name: the app was opened
TAIL_PAGE = "其他页"               # label of the neighbours ranked below the kept top n
DEFAULT_PAGE_CLASS = "top100以外页面合集"  # class of any page type not listed below
ON_DEMAND_PAGE = "点播"            # page type of an on-demand video page
OFFLINE_PLAY_PAGE = "离线播放"      # page type of an offline-play video page

# Page classes (url_2) and the page types (url_1) they hold.
PAGE_CLASSES = {
    "播放页": ["点播", "演唱会直播", "电视直播", "原生弹幕直播页"],
    "功能页": ["搜索", "正在缓存页", "我的", "已经缓存页", "启动app", "搜索结果页", "登陆页",
            "离线播放", "微信登陆", "腾讯登陆", "新浪登陆", "缓存空白页"],
    "频道运营页": ["首页频道页", "王牌强档", "频道管理", "专题", "H5页面类"],
    "其他页": ["播放记录", "收藏", "评论", "会员中心", "我的卡券", "会员卡兑换", "活动", "设置",
            "意见反馈", "剧集列表", "开通会员", "我的观影券", "我的订单", "会员片库", "个人资料编辑",
            "关于", "片库页面类"],
}


def page_type_classes(classes: dict[str, list[str]] = PAGE_CLASSES) -> dict[str, str]:
    """Invert a class -> page types table into page type -> class."""
    return {page_type: cls for cls, types in classes.items() for page_type in types}
